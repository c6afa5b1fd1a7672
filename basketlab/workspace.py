"""Where jobs write: tables, models and streaming checkpoints.

Jobs write under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Each batch run takes a fresh sub-folder,
so a run never overwrites or deletes another run's output.  Streaming jobs
use a folder named after their input instead, so that a restarted job finds
its checkpoint and resumes.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder, since there every task sees the local disk.  A cluster
    session must name a shared folder: a machine-local one would lose data
    with the executor that wrote it.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="basketlab-"))
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set: point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(path))
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set.

    Meant for tests and single-machine runs; on a cluster the folder comes
    from the cluster's configuration.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir() or fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return str(path).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/basketlab/{job}/run-{uuid.uuid4().hex[:12]}"


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths."""
    joined = "|".join(os.path.abspath(p) if "://" not in p else p for p in paths)
    return hashlib.sha1(joined.encode("utf-8")).hexdigest()[:12]


def stream_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is stable for one job over one input, for checkpoints."""
    return f"{shared_dir(spark)}/basketlab/{job}/input-{input_tag(*inputs)}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    hadoop_path, fs = _fs(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    hadoop_path, fs = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path``."""
    hadoop_path, fs = _fs(spark, path)
    return int(fs.getContentSummary(hadoop_path).getLength()) if fs.exists(hadoop_path) else 0


def input_state(spark: SparkSession, path: str) -> str:
    """Path, sizes and modification times of the files at ``path``: changes whenever the data do."""
    hadoop_path, fs = _fs(spark, path)
    files = [f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(hadoop_path)]
    return "|".join(sorted(files))


# Bytes of input per shuffle partition when sizing a job's shuffles.
PARTITION_TARGET_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(total_bytes: int, target: int = PARTITION_TARGET_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions so each holds about ``target`` bytes of input."""
    return max(minimum, -(-total_bytes // target))


def size_shuffle_partitions(spark: SparkSession, path: str) -> int:
    """Size ``spark.sql.shuffle.partitions`` from the input, unless it was configured.

    Adaptive execution later coalesces partitions that turn out small and
    splits skewed ones, so the estimate only needs to be big enough.
    """
    key = "spark.sql.shuffle.partitions"
    if spark.sparkContext.getConf().contains(key):
        return int(spark.conf.get(key))
    partitions = max(shuffle_partitions_for(input_bytes(spark, path)), spark.sparkContext.defaultParallelism)
    spark.conf.set(key, str(partitions))
    return partitions


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Settings for what the session computes meanwhile; the earlier ones return afterwards."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# Files of different partitions that a task keeps open while it writes.
OPEN_FILES = 64


def write_partitioned(df: DataFrame, path: str, by: str, mode: str) -> None:
    """Write ``df`` as Parquet to ``path``, partitioned by a column of few values.

    Rows go straight to the file of their value, instead of each task sorting
    all its rows by value first.  With more than :data:`OPEN_FILES` values, a task sorts the rest.
    """
    with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        df.write.mode(mode).partitionBy(by).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from a reliable checkpoint of it.

    For inputs that later steps read several times: the rows are computed
    once (kept in memory or on local disk meanwhile), written to the shared
    checkpoint folder, and the returned DataFrame reads them from there.  The
    lineage is cut, so a lost executor costs a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
