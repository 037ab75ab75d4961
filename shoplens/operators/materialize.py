"""Cut lineage for data that several jobs read.

When the session names a checkpoint folder (``spark.checkpoint.dir``,
which on a cluster is shared storage), the DataFrame is written there once as
a compressed table, so a lost executor never forces the whole upstream plan to
rerun, and readers scan only the columns they use.  Without one it is
persisted to executor memory and disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(spark) -> str | None:
    """The session's checkpoint folder.

    Applies ``spark.checkpoint.dir`` when only the setting is present.  On a
    cluster an unset folder stays unset (it must be shared storage); a
    local-mode session gets a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temp folder serves.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-checkpoints-"))
        return sc.getCheckpointDir()
    return None


_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends within the block.

    Queries that store their result are never read again from their shuffles, which would
    otherwise stay on the executors' disks until the plan is garbage collected.
    """
    before = spark.conf.get(_FREE)
    spark.conf.set(_FREE, True)
    try:
        yield
    finally:
        spark.conf.set(_FREE, before)


def materialize(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Compute df once and return a DataFrame that reads the stored result.

    ``reliable=False`` only persists, for small intermediate results (such
    as histograms) that are cheaper to recompute than to write out.
    """
    if reliable and checkpoint_dir(df.sparkSession):
        folder = work_folder(df.sparkSession, "stored")
        with freed_shuffles(df.sparkSession):
            df.write.option("compression", "zstd").parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def standing_folder(spark, name: str) -> str:
    """The folder of this name that every run finds again, beside the session's checkpoints."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and state")
    return f"{root.rstrip('/').rpartition('/')[0]}/shoplens/{name}"  # Spark gives each session a folder of its own below


def work_folder(spark, name: str) -> str:
    """A new folder for one run's outputs and state, inside the session's checkpoint folder.

    The checkpoint folder is the shared storage the cluster names for
    lineage cuts, so every executor can reach what a job writes here.
    """
    import uuid

    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and state")
    return f"{root.rstrip('/')}/shoplens/{name}-{uuid.uuid4().hex}"
