"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For every id in a link the smallest id that links reach: ``id``, ``component_id``.

    Each round hangs every id on the smallest one that its links or its parent's links
    reach, so a chain's length halves, and the links shrink to one for each id.  Once no
    link has a nearer end than the smallest neighbour, all groups are stars around their smallest id.
    """
    edges = links.select(F.greatest(left, right).alias("id"), F.least(left, right).alias("to")).where("id > to")
    edges, open_ends = stored(edges.distinct()), True
    while open_ends:
        # Every neighbour of an id, and the id itself, may as well link to the smallest of them.
        both = edges.select("id", "to").unionAll(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        moved = both.join(least, "id").select(F.explode(F.array(
            F.struct(F.col("to").alias("id"), F.col("least").alias("to"), (F.col("least") < F.least("id", "to")).alias("open")),
            F.struct("id", F.col("least").alias("to"), F.lit(False).alias("open")))).alias("link")).select("link.*")
        edges = stored(moved.where("id > to").groupBy("id", "to").agg(F.max("open").alias("open")))
        open_ends = not edges.where("open").isEmpty()
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("component_id")).distinct()
    return edges.select("id", F.col("to").alias("component_id")).unionAll(roots)
