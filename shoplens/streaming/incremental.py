"""Exactly-once incremental aggregation with Structured Streaming.

Order lines are read as a file stream with their declared schema.  Each
micro-batch is reduced to partial sums at a fine grain (such as order and
product) without touching the static tables, and the partials are written
to ``<store>/batch_id=<n>``, replacing that folder.  Spark's checkpoint
records which files each batch read, so after a stop the unfinished batch
is rerun with the same id and the same files and simply rewrites its
folder: no line is lost or counted twice.  Results merge the partials
with a grouped aggregate and join the static tables once, so late lines
revise the periods they belong to.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import ORDER_ITEMS


def read_line_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_ITEMS).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def partial_writer(partial: Callable[[DataFrame], DataFrame], store: str):
    """foreachBatch function writing each batch's partials to its own replaceable folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch_id={batch_id}")
    return write


def process_available(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], store: str,
                      checkpoint: str) -> None:
    """Process every line available now, resuming from the checkpoint, then stop."""
    query = (stream.writeStream.foreachBatch(partial_writer(partial, store))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
