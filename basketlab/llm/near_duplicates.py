"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when their sets of shingles overlap enough.  The
join finds all links between different texts without comparing all pairs:

* Prefixes.  With the shingles of all documents in one fixed order, rare ones
  first, two sets that overlap enough share a shingle within a short prefix
  of each.  Only documents that share a prefix shingle are candidates.
* Groups.  Documents with equal sets count as one, and sets with the same
  prefix and size form a group that is looked up once; its members come back
  only when they are compared.
* Bounds.  Prefix shingles that no other group has, or that come before the
  first one shared, cannot be part of an overlap.  They bound the similarity
  of a pair before its sets are read.
* Parities.  Each set is summed up by 256 bits, each of which tells whether an
  odd number of its shingles falls on it.  Every bit in which two sets differ
  is caused by a shingle that only one of them has, so the bits bound the
  similarity too.  Among the copies of one text, each edited in places of its
  own, they leave few pairs but those that are similar.
* Stars first.  Every group is compared with the most central group that it
  shares a shingle with.  Pairs already connected through such a star need no
  comparison, so a thousand copies of a text cost a thousand comparisons.

All remaining candidates between different components are then compared, on
their whole sets, so no link that joins two components is lost.

How often a shingle occurs is counted over all documents in a table of fixed
size; counts only decide the order of shingles, so collisions in it cost time
and never a link.  Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from basketlab.llm.components import connected_components
from basketlab.llm.row_ids import unique_ids
from basketlab.llm.stored import stored
from basketlab.llm.text_arrays import LOWER, WHITE, mix, pieces, span_hashes, word_spans
from basketlab.operators.joins import join_checked

SKETCH_BITS = 21  # 8 MB of counts
FAN_IN = 16  # tables of counts added up by one task
SMALL_SIDE_ROWS = 200_000  # ids to look up, at some 50 bytes each, that are broadcast rather than shuffled with the texts
_STEP = np.uint64(0xD6E8FEB86659FD93)
PARITIES = ["p0", "p1", "p2", "p3"]  # 64 bits each


def shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of consecutive runs of texts, and each text's bounds in them; repeats included.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text with fewer than ``width`` words, but at least one, has its
    whole word sequence as its only shingle.
    """
    for _, _, raw, bounds in pieces(texts):
        data = LOWER[raw]
        starts, ends = word_spans(data, WHITE)
        words = span_hashes(data, starts, ends)
        first = np.searchsorted(starts, bounds)
        count = np.diff(first)
        full = words.copy()
        for k in range(1, width):
            full = mix(full[: len(words) - k]) + words[k:] * _STEP
        full = mix(full)
        kept = np.where(count >= width, count - width + 1, np.minimum(count, 1))
        to = np.concatenate([[0], np.cumsum(kept)])
        out = np.empty(to[-1], dtype=np.uint64)
        long = count >= width
        rows = np.repeat(first[:-1][long] - (np.cumsum(kept[long]) - kept[long]), kept[long]) + np.arange(kept[long].sum())
        out[np.repeat(long, kept)] = full[rows]
        for i in np.flatnonzero((count > 0) & ~long):
            whole = np.array([count[i]], dtype=np.uint64)
            for k in range(first[i], first[i + 1]):
                whole = mix(whole) + words[k]
            out[to[i]] = mix(whole)[0]
        yield out, to


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _packed(counts: np.ndarray) -> pa.RecordBatch:
    small = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.RecordBatch.from_arrays([pa.array([zlib.compress(small.tobytes(), 1)], pa.binary())], ["counts"])


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.uint32)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all texts fall into each slot of a table of fixed size.

    Every task fills a table of its own; the tables are then added up in
    levels, so neither a task nor the driver reads more than a few of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for found, _ in shingles(batch.column(0), width):
                np.add.at(total, _slots(found), 1)
        yield _packed(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += _unpacked(packed.as_py())
        yield _packed(total)

    tables = docs.select("text").mapInArrow(count, "counts binary")
    n = tables.rdd.getNumPartitions()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        tables = tables.repartition(n).mapInArrow(add, "counts binary")
    total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    for row in tables.collect():  # FAN_IN rows at most
        total += _unpacked(bytes(row.counts))
    return np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document the size of its set, a digest and the parities of the set, and its prefix, rarest shingles first."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes, parities = [], [], [], []
            for found, bounds in shingles(batch.column(1), width):
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = np.unique(found[a:b])
                    n = len(own)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                    shared = -(-percent * n // 100)
                    order = np.lexsort((own, counts.value[_slots(own)]))
                    prefixes.append(own[order[: n - shared + 1]] if n else own)
                    odd = np.bincount((own & np.uint64(0xFF)).astype(np.int64), minlength=256) & 1
                    parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *prefixes]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                    *(pa.array(np.array(parities, dtype=np.int64).reshape(-1, len(PARITIES))[:, k]) for k in range(len(PARITIES))),
                ],
                ["doc_id", "n_shingles", "node", "prefix", *PARITIES],
            )

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("node", T.BinaryType()),
            T.StructField("prefix", T.ArrayType(T.LongType())),
            *(T.StructField(name, T.LongType()) for name in PARITIES),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _sets(docs: DataFrame, signatures: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``(node, n, hashes)``: the whole sorted set of each of the given nodes, read again from one of its texts."""

    def distinct_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(found[a:b]).tobytes() for found, bounds in shingles(batch.column("text"), width) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), pa.array(own, pa.binary())], ["node", "n", "hashes"])

    of = signatures.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    found = join_checked(docs.select("doc_id", "text"), stored(of), "doc_id", max_rows=SMALL_SIDE_ROWS)
    return found.select("node", "n", "text").mapInArrow(distinct_sorted, "node binary, n long, hashes binary")


def _overlaps(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of hashes that two sorted sets share."""
    count = [
        len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), assume_unique=True))
        for x, y in zip(a, b)
    ]
    return pa.array(count, pa.int64())


def _similar(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def _most_shared(n_a: Column, n_b: Column, parities_a: Column, parities_b: Column) -> Column:
    """The greatest overlap that the parities of two sets allow; NULL parities allow any."""
    differing = sum(F.bit_count(parities_a[name].bitwiseXOR(parities_b[name])) for name in PARITIES)
    return F.floor((n_a + n_b - F.coalesce(differing, F.lit(0))) / 2)


def _close_prefixes(pairs: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(x, y)`` of groups that may be similar enough, given how many shingles their prefixes share.

    What the prefix that ends first in the order shares with the other set lies
    in the other prefix too, so only shingles behind it can add to the overlap.
    """
    x = leaders.select(F.col("group").alias("x"), F.col("n").alias("n_x"), F.col("prefix").alias("prefix_x"))
    y = leaders.select(F.col("group").alias("y"), F.col("n").alias("n_y"), F.col("prefix").alias("prefix_y"))
    behind = F.ceil(F.lit(percent) * F.greatest("n_x", "n_y") / 100) - 1
    most = F.least("n_x", "n_y", F.size(F.array_intersect("prefix_x", "prefix_y")) + behind)
    return pairs.join(x, "x").join(y, "y").where(_similar(most, F.col("n_x"), F.col("n_y"), percent)).select("x", "y")


def _linked(pairs: DataFrame, docs: DataFrame, signatures: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets are similar enough."""
    pairs = stored(pairs)
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    sets = stored(_sets(docs, signatures, nodes, width))
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("hashes").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("hashes").alias("set_b"))
    compared = pairs.join(left, "a").join(right, "b")
    overlap = F.arrow_udf(_overlaps, "bigint")("set_a", "set_b")
    compared = compared.select("a", "b", "n_a", "n_b", overlap.alias("overlap"))
    return compared.where(_similar(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, where a link joins two documents whose sets of ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100.

    A document without words, or with a NULL text, has no shingles and is
    linked with nothing.  Each repeated row gets a row of its own, and rows
    whose ids are missing or repeat are compared by their own texts.  Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    docs, original = unique_ids(docs.select("doc_id", "text"))
    signatures = stored(_signatures(docs, width, percent))
    classes = signatures.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))

    # Sets with the same prefix and size: looked up once, under a common number.  Only leaders keep their prefix.
    nodes = signatures.where("n_shingles > 0").select(
        "node", F.col("n_shingles").alias("n"), F.struct(*PARITIES).alias("parities"), F.xxhash64("prefix", "n_shingles").alias("group")
    )
    nodes = nodes.dropDuplicates(["node"])
    groups = nodes.groupBy("group").agg(F.min("node").alias("leader"), (F.count(F.lit(1)) == 1).alias("alone"))
    members = stored(nodes.join(groups, "group").select("group", "leader", "alone", "node", "n", "parities"))
    leading = members.where("node = leader").select("node", "group", "n", F.when(F.col("alone"), F.col("parities")).alias("parities"))
    leading = stored(signatures.select("node", "prefix").join(leading, "node").dropDuplicates(["node"]).select("group", "n", "prefix", "parities"))
    listed = leading.select("group", F.posexplode("prefix").alias("place", "shingle"))

    # Of the prefix shingles, those of two groups or more.  If one is the first that two sets share, their
    # overlap consists of shared shingles from its place on.  The prefix that ends first in the order shares
    # nothing that lies behind the other one, so its ``reach`` is a bound, and the greater of both always is.
    common = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1").select("shingle")
    shared = F.count(F.lit(1)).over(Window.partitionBy("group").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0))
    reach = F.ceil(F.lit(percent) * F.col("n") / 100) - 1 + shared  # behind the prefix, and shared within it
    left = (F.col("n") - F.col("place")).cast("long")  # shingles of the set from this place on
    met = listed.join(common, "shingle").join(leading.select("group", "n", "parities"), "group")
    postings = stored(met.select("shingle", "group", "n", "parities", reach.alias("reach"), left.alias("left")))

    def close(a: str, b: str) -> Column:
        """Whether two sets can be similar enough if their first common shingle is that of the postings ``a`` and ``b``."""
        of_a, of_b = ({name: F.col(f"{x}{name}") for name in ("n", "reach", "left", "parities")} for x in (a, b))
        most = F.least(F.greatest(of_a["reach"], of_b["reach"]), of_a["left"], of_b["left"], _most_shared(of_a["n"], of_b["n"], of_a["parities"], of_b["parities"]))
        return _similar(most, of_a["n"], of_b["n"], percent)

    # Each group with the most central group that it meets, and members with their group's leader.
    central = F.struct((F.lit(1.0) - F.col("reach") / F.col("n")).alias("apart"), "group", "n", "reach", "left", "parities")
    hub = postings.groupBy("shingle").agg(F.min(central).alias("hub"))
    meets = postings.join(hub, "shingle").where((F.col("group") != F.col("hub.group")) & close("", "hub."))
    stars = meets.groupBy("group").agg(F.min("hub").alias("hub")).select(F.col("group").alias("x"), F.col("hub.group").alias("y"))
    leaders = members.where("node = leader").select("group", "leader")
    stars = stars.join(leaders.select(F.col("group").alias("x"), F.col("leader").alias("a")), "x")
    stars = stars.join(leaders.select(F.col("group").alias("y"), F.col("leader").alias("b")), "y").select("a", "b")
    several = members.where("node <> leader").select("group", F.col("node").alias("a"), F.col("leader").alias("b"))
    found = stored(_linked(stars.unionByName(several.select("a", "b")), docs, signatures, width, percent))
    near = connected_components(found)

    # All other candidates, where two components meet.
    met = postings.select("group").union(several.select("group")).distinct()
    placed = members.select("group", "node", "n", "parities").join(met, "group", "left_semi").join(near, "node", "left")
    placed = stored(placed.select("node", "group", "n", "parities", F.coalesce("component", "node").alias("component")))
    spread = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    lists = postings.join(spread, "group")
    main = lists.groupBy("shingle").agg(F.min("low").alias("main_low"), F.max("high").alias("main_high"), F.max_by("low", F.col("reach") / F.col("n")).alias("main"))
    lists = lists.join(main.where("main_low <> main_high").select("shingle", "main"), "shingle")
    a, b = lists.alias("a"), lists.alias("b")
    meeting = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group"))
    apart = (F.col("a.low") != F.col("b.low")) | (F.col("a.high") != F.col("b.high")) | (F.col("a.low") != F.col("a.high"))
    outside = a.where((F.col("a.low") != F.col("a.main")) | (F.col("a.high") != F.col("a.main")))
    rest = outside.join(b, meeting & apart & close("a.", "b.")).select(F.least("a.group", "b.group").alias("x"), F.greatest("a.group", "b.group").alias("y"))
    rest = _close_prefixes(rest.distinct(), leading, percent)
    rest = rest.unionByName(spread.where("low <> high").select(F.col("group").alias("x"), F.col("group").alias("y")))
    of_x = placed.select(F.col("group").alias("x"), *(F.col(name).alias(f"{name}_a") for name in ("node", "n", "parities", "component")))
    of_y = placed.select(F.col("group").alias("y"), *(F.col(name).alias(f"{name}_b") for name in ("node", "n", "parities", "component")))
    most = _most_shared(F.col("n_a"), F.col("n_b"), F.col("parities_a"), F.col("parities_b"))
    may_link = (F.col("component_a") != F.col("component_b")) & _similar(most, F.col("n_a"), F.col("n_b"), percent)
    pairs = rest.join(of_x, "x").join(of_y, (rest["y"] == of_y["y"]) & may_link)
    pairs = pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    joined = connected_components(found.unionByName(_linked(pairs, docs, signatures, width, percent)))

    smallest = joined.join(classes, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("node", "component_id")
    labelled = signatures.join(classes, "node", "left").join(named, "node", "left")
    labelled = labelled.select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"))
    return labelled.select(original("doc_id").alias("doc_id"), "n_shingles", original("component_id").alias("component_id"))
