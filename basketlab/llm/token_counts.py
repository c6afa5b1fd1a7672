"""Document lengths in flat files of token ids that have no index.

A flat token file is nothing but 16-bit ids, big end first, with an
end-of-document id after each document.  Files are cut into blocks, each block
is searched for that id in one vectorised comparison, and a prefix scan over
the blocks of a file carries the place of the last separator forward, so that
documents spanning blocks get their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOKEN_BYTES = 2
BLOCK_TOKENS = 1 << 19


def separator_places(blocks: DataFrame, separator: int) -> DataFrame:
    """``(file, first, n_tokens, places)`` of blocks ``(file, first, ids)``; places count from the file's start."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (first, ids) in enumerate(zip(batch.column("first").to_pylist(), batch.column("ids"))):
                tokens = np.frombuffer(ids.as_buffer(), dtype=">u2", count=len(ids.as_buffer()) // TOKEN_BYTES)
                places = np.flatnonzero(tokens == separator) + first
                ends = pa.array([0, len(places)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").slice(i, 1), pa.array([first]), pa.array([len(tokens)], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(places, pa.int64()))],
                    ["file", "first", "n_tokens", "places"],
                )

    return blocks.select("file", "first", "ids").mapInArrow(scan, "file string, first long, n_tokens long, places array<long>")


def count_document_tokens(spark: SparkSession, path: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, first_token, n_tokens)`` for every document in the token files under ``path``.

    Documents are numbered from 0 within their file; the separator is not
    counted.  Two separators in a row enclose a document of no tokens.  What
    follows the last separator counts as a document if it has any tokens; half
    an id at the end of a file is ignored.

    A file is read whole by one task, which needs memory for it: write files of
    some hundred megabytes.  Spark refuses binary files of 2 GB and more.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    size = block_tokens * TOKEN_BYTES
    cut = files.where("length > 1").select("path", "content", F.explode(F.expr(f"sequence(0L, length - 2, {size}L)")).alias("at"))
    blocks = cut.select(
        F.col("path").alias("file"),
        (F.col("at") / TOKEN_BYTES).cast("long").alias("first"),
        F.substring("content", F.col("at").cast("int") + 1, F.lit(size)).alias("ids"),
    )
    found = separator_places(blocks, separator)
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.withColumns(
        {
            "last": F.coalesce(F.max(F.array_max("places")).over(earlier), F.lit(-1).cast("long")),
            "before": F.coalesce(F.sum(F.size("places")).over(earlier), F.lit(0).cast("long")),
            "end": F.when(F.lead("first").over(Window.partitionBy("file").orderBy("first")).isNull(), F.col("first") + F.col("n_tokens")),
        }
    )
    # the end of a file closes its last document as a separator would, unless one stands there already
    open_end = F.col("end") - 1 > F.coalesce(F.array_max("places"), F.col("last"))
    closed = scanned.withColumn("places", F.when(open_end, F.concat("places", F.array("end"))).otherwise(F.col("places")))
    documents = closed.select("file", "before", "last", "places", F.posexplode("places").alias("i", "place"))
    start = F.when(F.col("i") == 0, F.col("last")).otherwise(F.get("places", F.col("i") - 1)) + 1
    return documents.select("file", (F.col("before") + F.col("i")).alias("document"), start.alias("first_token"), (F.col("place") - start).alias("n_tokens"))
