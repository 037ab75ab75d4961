"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def bounded_sample(rows: DataFrame, columns: list[str], max_chars: int, max_rows: int = SAMPLE_ROWS,
                   key: str = "doc_id", text: str = "text") -> list[tuple]:
    """Whole rows in the order of a hash of their key, as many as ``max_rows`` and ``max_chars`` allow.

    First only keys and lengths are ordered, so no more text than the sample's own travels.
    """
    order = F.xxhash64(F.col(key), F.lit(17))
    sizes = rows.select(F.col(key).alias("key"), F.length(text).alias("size"), order.alias("at")).orderBy("at", "key").limit(max_rows).collect()
    keys, room = [], max_chars
    for row in sizes:
        if row["size"] <= room:
            keys.append(row["key"])
            room -= row["size"]
    if not keys:
        return []
    chosen = rows.sparkSession.createDataFrame([(k,) for k in keys], f"_key {rows.schema[key].dataType.simpleString()}")
    found = rows.join(F.broadcast(chosen), rows[key] == chosen["_key"], "left_semi").select(order.alias("_at"), key, *(c for c in columns if c != key))
    return [tuple(row[c] for c in columns) for row in sorted(found.toLocalIterator(), key=lambda row: (row["_at"], row[key]))]
