"""Mix sources of text to target weights.

Each source is a stream of its documents' words, cut into blocks of fixed
length.  A source's target says how many of its words the mix takes.  That
gives a number of slots, one block each; every slot draws an output shard, so
the sources' counts in a shard are a multinomial draw given the totals.  A
pseudorandom permutation of the source's block numbers tells which block fills
a slot (each of its rounds pairs up all numbers and swaps about half the pairs), pass after pass when a source is used more than once, and blocks are
joined to slots by number.  The last slot takes only what is missing to the
target.

Everything is a function of the documents and the parameters, so a rerun, or
a task repeated after an executor was lost, gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.llm.row_ids import free_name, unique_ids
from basketlab.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
_CHUNK = 4096  # slots that one row expands to

ROUNDS = 24  # of the permutation of block numbers


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``(source, source_size, target)``: how many words the mix takes from each source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    split ``share`` times all words.  No target exceeds ``repeats`` times its
    source's size; what is left over goes to the others by weight.  ``share``
    must not exceed ``repeats``.  One task sees a row per source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.lit(float(repeats)) * F.col("source_size")
    ranked = sizes.withColumn("weight", weight).withColumn("fills_at", most / F.col("weight"))
    # Words per unit of weight if all sources that fill up earlier stop at their most.
    everything = Window.partitionBy()
    earlier = everything.orderBy("fills_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum(most).over(earlier), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - spent) / weights_left
    levels = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    target = F.least(most, F.coalesce(final, F.lit(math.inf)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _placed(sized: DataFrame) -> DataFrame:
    """Each document's first word in the stream of its source.

    Streams are laid out in parts, whose number grows with the root of the
    table's size, so that no task sorts a whole source.
    """
    parts = 1 + math.isqrt(sized.count()) // 8
    parted = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    totals = parted.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    before = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    within = parted.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
    joined = within.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    return joined.select("doc_id", "source", "size", (F.col("offset") + F.col("within")).alias("start"))


def permuted(number: Column, count: Column, *key: str | Column) -> Column:
    """A pseudorandom permutation of the numbers from 0 to ``count - 1``, another one for every ``key``.

    Each round pairs every number with the one that adds up with it to a
    drawn sum (modulo ``count``), and a draw for the pair tells whether the two
    change places.  So every round is a permutation, whatever ``count`` is.
    """

    def swapped(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), count) - x, count)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swapped)


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """``(source, pass, block, shard, words)``: every slot of the mix and the block that fills it.

    The last block of a source, which may be short, comes last in each pass.
    """
    size = F.col("source_size")
    blocks = F.ceil(size / block_words).cast("long")
    passes = targets.where("source_size > 0").select(
        "source",
        size.alias("source_size"),
        blocks.alias("blocks"),
        F.round("target").cast("long").alias("wanted"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.round("target") / size).cast("long"))).alias("pass"),
    )
    passes = passes.withColumn("wanted", F.least("source_size", F.col("wanted") - F.col("pass") * F.col("source_size")))
    passes = passes.where("wanted > 0").withColumn("slots", F.ceil(F.col("wanted") / block_words).cast("long"))
    all_slots = F.sum("slots").over(Window.partitionBy())
    passes = passes.withColumn("shards", F.greatest(F.lit(1), F.ceil(all_slots / SHARD_BLOCKS)).cast("long"))
    chunks = passes.withColumn("from", F.explode(F.expr(f"sequence(0L, slots - 1, {_CHUNK}L)")))
    chunks = chunks.repartition("source", "pass", "from")
    slots = chunks.withColumn("slot", F.explode(F.expr(f"sequence(from, least(slots, from + {_CHUNK}L) - 1)")))
    whole = F.greatest(F.col("blocks") - 1, F.lit(1))
    return slots.select(
        "source",
        "pass",
        F.when(F.col("slot") < F.col("blocks") - 1, permuted(F.col("slot"), whole, "source", "pass")).otherwise(F.col("slot")).alias("block"),
        F.pmod(F.xxhash64("source", "pass", "slot"), F.col("shards")).alias("shard"),
        F.least(F.lit(block_words), F.col("wanted") - F.col("slot") * block_words).alias("words"),
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(sized, targets, pieces)`` of a mix of all documents.

    ``sized`` has ``doc_id``, ``source``, ``size`` (words, separated by ASCII
    white space; 0 for NULL) and ``start``, the document's place in its source,
    for every row.  ``targets`` is what :func:`source_targets` returns.
    ``pieces`` lists what the mix consists of: ``n_words`` words from
    ``first_word`` on of the document with this ``doc_id``, ``source`` and
    ``start``, for output shard ``shard``.  A NULL source is a source.
    """
    size = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))).cast("long")
    sized = materialize(_placed(materialize(docs.select("doc_id", "source", size.alias("size")))))
    targets = materialize(source_targets(sized, weights, share, repeats))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = sized.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    slots = _slots(targets, block_words).withColumnsRenamed({"source": "s", "block": "b"})
    met = parts.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    pieces = met.select("shard", "pass", "source", "block", "doc_id", "start", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))
    return sized, targets, pieces.where("n_words > 0")


def mixed_texts(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as rows with the columns of ``docs``: one row per piece, ``text`` being that piece.

    A piece keeps the white space of its document; one that is the whole
    document is its text unchanged.  ``n_chars``, where present, is the
    piece's length.  Rows whose ids are missing or repeat are documents of
    their own.
    """
    rows, original = unique_ids(docs)
    _, _, pieces = mix_sources(rows, weights, share, repeats, block_words)
    chosen = free_name(docs, "pieces")
    joined = rows.join(pieces.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias(chosen)), "doc_id")
    # a word with the white space before it, and the last one also with what follows
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"), F.lit(0))

    def cut(words: Column) -> Column:
        return F.transform(chosen, lambda p: F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), ""))

    texts = F.explode(F.transform(F.array(words), cut)[0])  # each text is split once, however many pieces it gives
    mixed = joined.select(*(texts.alias("text") if c == "text" else original(c).alias(c) if c == "doc_id" else c for c in docs.columns))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed
