"""Corpus jobs: each applies one operator to the whole ``documents`` table.

Every job takes ``(spark, data_dir)`` and returns one row per document with
its ``doc_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import language_id, quality_model, quality_rules, toxicity
from basketlab.llm.byte_pairs import TokenColumns
from basketlab.llm.fingerprints import compare_with_edits
from basketlab.llm.learned import labelled_sample, score_column
from basketlab.llm.license_notices import license_spans
from basketlab.llm.mixing import mix_sources
from basketlab.llm.near_duplicates import near_duplicates
from basketlab.llm.row_ids import unique_ids
from basketlab.llm.sharding import assign_shards
from basketlab.workspace import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(n: int) -> Column:
    """A fixed fold from 0 to n - 1 for each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, from a model trained on four of five folds of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = toxicity.train(*labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", ~held_out))
    return _scored(docs, held_out, score_column(docs, model, toxicity.score_texts))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, from a model trained on two of three folds of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = quality_model.train(*labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", ~held_out))
    return _scored(docs, held_out, score_column(docs, model, quality_model.score_texts))


def language_predictions(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The likeliest language of each document, from a model trained on three of four folds of the known languages.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        vocabulary = language_id.read_vocabulary(file.readlines())
    model = language_id.train(*language_id.language_sample(docs, ~held_out), vocabulary)
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_id.predicted_language(docs, model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to, at 90% of three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=90)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them.

    Comparing the digests with those of another encoder, and of the original
    text, shows whether a corpus was tokenized exactly.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    docs = _table(spark, data_dir, "documents")
    columns = TokenColumns(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoded = docs.select("doc_id", columns.encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", columns.decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


# Notices whose exact occurrences are counted separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document mentions, exactly or with a few typing errors, and where."""
    found = license_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("license_spans", lambda s: (s["errors"] == 0) & s["notice"].isin(*BASE_NOTICES))
    found = found.select("doc_id", F.col("license_words").alias("n_words"), "license_spans", exact.alias("base"))
    closest = F.array_max(F.transform("license_spans", lambda s: F.lit(1.0) - s["errors"] / F.length(s["notice"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("license_spans.label")), ",").alias("labels"),
        F.coalesce(closest, F.lit(0.0)).alias("score"),
        F.col("license_spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs, original = unique_ids(_table(spark, data_dir, "documents"))
    sized, targets, pieces = mix_sources(docs)
    row = ["doc_id", "source", "start", "size"]
    pieces = pieces.select("doc_id", "source", "start", F.lit(None).cast("long").alias("size"), "n_words")
    rows = pieces.unionByName(sized.select(*row, F.lit(0).cast("long").alias("n_words")))
    # an empty document may begin where the next one does, hence the id in the key
    taken = rows.groupBy("doc_id", "source", "start").agg(F.max("size").alias("size"), F.sum("n_words").alias("taken"))
    targets = targets.withColumnRenamed("source", "s")
    taken = taken.join(targets, F.col("source").eqNullSafe(F.col("s")))
    return taken.select(original("doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbols and repetition of each document, and whether it passes the quality rules."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    order = quality_rules.measured_order(docs, quality_rules.default_rules())  # from the texts alone, before anything is counted
    judged = quality_rules.apply_rules(quality_rules.text_measures(docs), quality_rules.default_rules(F.col("n_words")), order)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judged.select("doc_id", *counts, base_failed.alias("base_failed"), "broken_rule")
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"), "broken_rule")


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document's are."""
    return compare_with_edits(_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 shards, and its shard once there is one more."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    crc = F.crc32(F.coalesce("text", F.lit("")))
    docs = _table(spark, data_dir, "documents").select("doc_id", size.cast("long").alias("size"), crc.alias("text_crc32"))
    return assign_shards(docs, 24).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
