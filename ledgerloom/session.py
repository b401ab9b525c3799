"""Session settings and the shared work folder.

Jobs that must cut lineage or stage a table before replacing another write into the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor can reach, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error when none is configured."""
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        root = conf_value
    else:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job's output."""
    path = f"{checkpoint_root(spark)}/ledgerloom/{purpose}-{uuid.uuid4().hex}"
    if _temporary.get() is not None:
        _temporary.get().append(path)
    return path


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that are made inside the block when it ends.

    What is computed inside must be stored before the end, in a folder made outside.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_once(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` as Parquet to ``path``, or do nothing where a finished write is there.

    The files are written next to ``path`` and renamed when complete, so a job that is
    stopped leaves nothing under ``path`` and can simply run again.
    """
    spark = rows.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    # Readers of the parent folder skip names that start with an underscore.
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_writing-{uuid.uuid4().hex}")
    rows.write.partitionBy(*partitions).parquet(unfinished.toString())
    if not files.rename(unfinished, target):
        raise RuntimeError(f"could not move {unfinished.toString()} to {path}")


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result may have any columns, such as that of a user's own SQL.
    """
    ensure_context_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared checkpoint folder and read back.

    Used before a plan overwrites a path it reads, and where one result feeds two
    actions that must see identical rows. The copy is Parquet, which takes about half of a
    checkpoint's space, and later steps read only the columns that they need.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
