"""Prepare a training corpus from raw documents.

Toxic and poor documents are removed, of every group of near-duplicates one
document stays, the sources are mixed to their weights, and the mix is
encoded into token ids.  Each stage reads what the one before has written, so
a stage can be rerun alone and a lost executor costs no more than its tasks.

Stages take ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``documents``
and ``labels`` tables that classifiers are trained on, and return the
documents that remain, with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import quality_model, toxicity
from basketlab.llm.byte_pairs import TokenColumns
from basketlab.llm.learned import labelled_sample, score_column
from basketlab.llm.mixing import mixed_texts
from basketlab.llm.near_duplicates import near_duplicates
from basketlab.llm.row_ids import unique_ids
from basketlab.workspace import run_dir, table_path


def _sample(spark: SparkSession, sf_dir: str, label: str):
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return labelled_sample(documents, labels, label)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; those without text stay."""
    model = toxicity.train(*_sample(spark, sf_dir, "toxic"))
    wordless = F.coalesce(F.trim("text"), F.lit("")) == ""
    return docs.where(wordless | (score_column(docs, model, toxicity.score_texts) < 0.5))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    model = quality_model.train(*_sample(spark, sf_dir, "quality"))
    return docs.where(score_column(docs, model, quality_model.score_texts) >= 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and every other document.

    Rows whose ids are missing or repeat are documents of their own.
    """
    rows, original = unique_ids(docs)
    removed = near_duplicates(rows).where("doc_id <> component_id").select("doc_id")
    return rows.join(removed, "doc_id", "left_anti").withColumn("doc_id", original("doc_id")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, so many from each source as its weight asks for."""
    return mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, with the document and source that it comes from."""
    columns = TokenColumns(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", columns.encode("text").alias("ids"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality classifier", remove_poor),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written before the next one reads it."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
