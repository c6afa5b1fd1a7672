"""Training on a bounded labelled sample and scoring whole tables.

Labels may be plentiful, but a small model needs only some of them: the
driver receives at most ``per_class`` texts of each class, none longer than
``max_chars``.  Scoring has no such bounds; it runs over every row in Arrow
batches, with the model broadcast (about a megabyte, whatever the data).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts per class, and the longest of them, that a model is trained on.
PER_CLASS = 1000
MAX_CHARS = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, allowed: Column | None = None, per_class: int = PER_CLASS, max_chars: int = MAX_CHARS
) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of up to ``per_class`` documents of each class.

    Documents are picked in the order of a hash of their id, so the same
    tables give the same sample.  ``allowed`` is a condition on ``doc_id``
    that training rows must meet.  Rows with a NULL id, text or label and
    texts over ``max_chars`` are not used for training.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    if allowed is not None:
        known = known.where(allowed)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    # twice as many ids as needed, as some of their texts may be missing or too long
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = [known.where(F.col("label") == k).orderBy(*order).limit(2 * per_class) for k in (0, 1)]
    found = texts.join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    picked = [found.where(F.col("label") == k).orderBy(*order, "text").limit(per_class) for k in (0, 1)]
    table = picked[0].unionByName(picked[1]).select("text", "label").toArrow()
    return table["text"].combine_chunks(), table["label"].to_numpy()


def score_column(docs: DataFrame, model: object, score: Callable[[pa.Array, object], np.ndarray], text: str = "text") -> Column:
    """The model's score of each row's whole text, as a column expression."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, shared.value), pa.float64())

    return F.arrow_udf(scored, "double")(docs[text])
