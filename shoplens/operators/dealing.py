"""Deal rows over tasks so that more rows make more tasks, not larger ones.

The session's number of shuffle partitions is fixed, so a task's sorts and groups would
grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 250_000


def dealt(df: DataFrame, key: str, table: DataFrame | None = None) -> DataFrame:
    """Rows with equal ``key`` in one task, which holds about ``TASK_ROWS`` rows of ``table`` (default ``df``).

    ``table`` should be cheap to count, as stored tables are.  Few rows are left to the session's own setting.
    """
    tasks = (table or df).count() // TASK_ROWS
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, key)
    return df.repartition(key)
