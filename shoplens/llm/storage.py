"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.materialize import freed_shuffles


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="text-checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write df to the shared folder and read it from there."""
    shared_folder(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write df as a compressed table in the shared folder and read it from there."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    with freed_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
