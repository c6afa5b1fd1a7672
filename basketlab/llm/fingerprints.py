"""Fingerprints of documents that survive edits.

A rolling hash over the last few bytes decides where a text is cut, so cuts
depend on nearby content only and an edit moves none of the others.  Each
chunk gives one character of a signature.  How often a text is cut follows
from its length; a fingerprint therefore holds two signatures, at one block
size and at its double, so that texts whose lengths differ by less than half
still have one in common.  Likeness is one minus the edit distance of the
signatures relative to their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.llm.text_arrays import mix, pieces, span_hashes
from basketlab.operators.cumulative import range_boundaries

SMALLEST_BLOCK = 3
SIGNATURE_CHUNKS = 64
_WINDOW = 7
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
# Signatures that share no run of this many characters are unrelated.
COMMON_RUN = 5


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the bytes up to and including each place, as far as the window reaches back."""
    value = np.zeros(len(data), dtype=np.uint64)
    for back in range(min(_WINDOW, len(data))):
        value[back:] += (data[: len(data) - back].astype(np.uint64) + np.uint64(1)) << np.uint64(8 * back)
    return mix(value) >> np.uint64(32)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """``block:signature:signature at twice the block`` of every text; NULL counts as empty."""
    out: list[str] = []
    for _, _, data, bounds in pieces(texts):
        rolled = _rolling(data)
        for begin, end in zip(bounds[:-1] + 1, bounds[1:] - 1):  # without the added spaces
            out.append(_fingerprint(data[begin:end], rolled[begin:end]))
    return out


def _fingerprint(data: np.ndarray, rolled: np.ndarray) -> str:
    rolled = rolled.copy()
    rolled[: _WINDOW - 1] = 1  # the window would reach into the text before; 1 is never a cut
    block = SMALLEST_BLOCK
    while block * SIGNATURE_CHUNKS < len(data):
        block *= 2
    while True:
        cuts = np.flatnonzero(rolled % np.uint64(block) == 0) + 1
        if len(cuts) >= SIGNATURE_CHUNKS // 2 or block == SMALLEST_BLOCK:
            break
        block //= 2
    double = cuts[rolled[cuts - 1] % np.uint64(2 * block) == 0]
    return f"{block}:{_signature(data, cuts)}:{_signature(data, double)}"


def _signature(data: np.ndarray, cuts: np.ndarray) -> str:
    """One character per chunk; what follows the last place of the signature is one chunk."""
    if not len(data):
        return ""
    cuts = cuts[cuts < len(data)][: SIGNATURE_CHUNKS - 1]
    starts = np.concatenate([[0], cuts])
    ends = np.concatenate([cuts, [len(data)]])
    return _ALPHABET[span_hashes(data, starts, ends) >> np.uint64(58)].tobytes().decode("ascii")


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, a whole column of the table at a time as the bits of two integers."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises = rises << 1 | 1
        up = ((falls << 1) | ~(diagonal | rises)) & full
        down = rises & diagonal & full
    return distance


def _signature_likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    runs = {a[i : i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i : i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def likeness(a: str, b: str) -> float:
    """From 0 (unrelated, or lengths too far apart) to 1 (equal fingerprints)."""
    if a == b:
        return 1.0
    (block_a, *signatures_a), (block_b, *signatures_b) = a.split(":"), b.split(":")
    at_a = {int(block_a): signatures_a[0], 2 * int(block_a): signatures_a[1]}
    at_b = {int(block_b): signatures_b[0], 2 * int(block_b): signatures_b[1]}
    return max((_signature_likeness(at_a[k], at_b[k]) for k in at_a.keys() & at_b.keys() if at_a[k] and at_b[k]), default=0.0)


def _in_order(docs: DataFrame, parts: int) -> DataFrame:
    """``(key, part, last, doc_id, text)`` dealt out by ranges of ids, each range from its highest id down.

    A range ends with a copy (``last``) of the document that follows it, so
    every document has the next one right behind it in the same task.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), "doc_id", "text")
    cuts = range_boundaries(keyed, "key", parts)
    keyed = keyed.withColumn("at", F.col("key").cast("double"))
    splits = [float("-inf"), *cuts, float("inf")]
    if cuts:
        ranged = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(keyed).drop("at")
    else:
        ranged = keyed.withColumn("part", F.lit(0.0)).drop("at")
    tops = sorted(ranged.groupBy("part").agg(F.max("key").alias("key")).collect())  # a row per range at most
    if not tops:
        return ranged.withColumn("last", F.lit(False))
    behind = [(key, tops[(i + 1) % len(tops)]["part"]) for i, (_, key) in enumerate(tops)]
    behind = docs.sparkSession.createDataFrame(behind, "key long, part double")
    copies = ranged.drop("part").join(F.broadcast(behind), "key").withColumn("last", F.lit(True))
    dealt = ranged.withColumn("last", F.lit(False)).unionByName(copies).repartition(parts, "part")
    return dealt.sortWithinPartitions("part", "last", F.desc("key"), "text")


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare it with both that and the next document.

    Documents follow one another by descending ``doc_id`` (NULL last), and
    after the last comes the first.  In the edited version the last third of
    a text is replaced by as much of the next one's beginning.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, one row for each
    input row.  NULL texts count as empty.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple | None = None  # the last row seen, which still lacks its next document
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("last").to_pylist(), texts, fingerprint_texts(pa.array(texts, pa.string()))))
            if waiting:
                rows.insert(0, waiting)
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
            waiting = rows[-1] if rows else None
            edited = []
            for (_, _, text, _), (_, _, following, _) in pairs:
                third = len(text) // 3
                edited.append(text[: len(text) - third] + following[:third])
            prints = fingerprint_texts(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([a[0] for a, _ in pairs], batch.schema.field("doc_id").type),
                    "n_chars": pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(e.encode("utf-8")).hexdigest() for e in edited], pa.string()),
                    "fingerprint": pa.array([a[3] for a, _ in pairs], pa.string()),
                    "edited_fingerprint": pa.array(prints, pa.string()),
                    "near_edited": pa.array([likeness(a[3], p) for (a, _), p in zip(pairs, prints)], pa.float64()),
                    "near_next": pa.array([likeness(a[3], b[3]) for a, b in pairs], pa.float64()),
                }
            )

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_chars", T.LongType()),
            T.StructField("edited_sha256", T.StringType()),
            T.StructField("fingerprint", T.StringType()),
            T.StructField("edited_fingerprint", T.StringType()),
            T.StructField("near_edited", T.DoubleType()),
            T.StructField("near_next", T.DoubleType()),
        ]
    )
    if parts is None:  # as the input grows, its files are read in more partitions
        parts = 2 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * docs.rdd.getNumPartitions())
    return _in_order(docs, parts).mapInArrow(report, schema)
