"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Largest size that a lookup side may have in memory to be broadcast, and what its hash table adds per row.
BROADCAST_BYTES = 64 << 20
HASH_ROW_BYTES = 100


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system or object store path that
    every executor can reach.  Only when the session leaves it unset (local
    runs and tests) is a fresh local folder created and registered.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="chargeline-")
        try:
            spark.conf.set(CHECKPOINT_SETTING, root)
        except Exception:  # core settings may be read-only at runtime; the context setting below suffices
            pass
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder, files = _hadoop_path(spark, path)
    files.mkdirs(folder)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and the file system it lies on."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hadoop_path, files = _hadoop_path(spark, path)
    return files.exists(hadoop_path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none where it does not exist."""
    hadoop_path, files = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def broadcast_if_small(df: DataFrame, byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it takes at most about ``byte_limit`` in memory.

    Its size is taken from the number of rows, counted up to the limit, and the usual width
    of its column types.  A larger side is returned unmarked, so the join falls back to a
    shuffle join chosen by Catalyst and AQE.
    """
    row_limit = byte_limit // (df._jdf.schema().defaultSize() + HASH_ROW_BYTES)
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df


def write_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as a Parquet table in a new work folder and return the table as read back."""
    path = f"{run_folder(rows.sparkSession, purpose)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where several branches of one job read the same intermediate result:
    without it each branch would re-read and re-parse the raw log.  The copy is
    reliable storage, so it also cuts lineage and survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    # Not cached first: a cached plan keeps its shuffle partition count, while an
    # uncached one lets adaptive execution coalesce small outputs before writing.
    return df.checkpoint(eager=True)
