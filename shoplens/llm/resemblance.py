"""Group documents that share most of their word shingles, with HyperMinHash registers.

Each of several rounds deals a document's shingles to a few buckets and keeps the smallest
hash of each bucket, as its number of leading zeros and the bits that follow: two bytes
where a MinHash takes eight.  Documents whose registers of a whole round are equal share a
key.  The share of equal registers, corrected for those that are equal by accident,
estimates how much two sets have in common; pairs that may be similar are then verified
on all of their shingles.

Equal sets count once.  The others are first compared with the lead of each key, its
document with the smallest id, which joins most groups.  Where a key still reaches over
several groups, its documents are gathered in clusters, and those outside a cluster's
largest group are compared with all of the cluster, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graphs import components
from shoplens.llm.marks import is_marked, marks_of
from shoplens.llm.near_duplicates import shingle_sets
from shoplens.llm.packs import cut, give_back, ragged
from shoplens.llm.storage import stored, written
from shoplens.llm.tokens import mix, powers, word_hashes

SIMILAR = 85  # per cent
ROUNDS = 24  # sets of that similarity share no key with a chance below one in a million
BUCKETS = 5  # of a round
MANTISSA = 10  # bits kept after the leading zeros and the first one
EMPTY = 0xFFFF  # register of a bucket without shingles
ACCIDENT = 0.34 / (1 << MANTISSA)  # chance that the registers of two different smallest hashes are equal
MARGIN = 0.2  # by which an estimate may be too low: six standard deviations
SLICE = 1 << 15  # shingles hashed together, which fit a core's cache
BLOCK = 1 << 20  # shingles of a block
_ROW = 100  # shingles that comparing two documents' registers costs

_ODD = powers(0xD6E8FEB86659FD93, ROUNDS + 1)[1:]


def registers(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sets that stand one after another: a row for each set."""
    least = np.full((len(sizes), ROUNDS, BUCKETS), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[filled])
    begins = ends - sizes[filled]
    at = 0
    while at < len(filled):
        to = max(at + 1, int(np.searchsorted(ends, begins[at] + SLICE, side="right")))
        part, cuts = shingles[begins[at]:ends[to - 1]], begins[at:to] - begins[at]
        for number, odd in enumerate(_ODD):
            hashed = part * odd
            high = (hashed >> np.uint64(32)).astype(np.uint32)
            bucket = (hashed.astype(np.uint32) ^ high & np.uint32(0xFFFF)) % np.uint32(BUCKETS)
            for one in range(BUCKETS):
                least[filled[at:to], number, one] = np.minimum.reduceat(np.where(bucket == one, high, np.uint32(0xFFFFFFFF)), cuts)
        at = to
    mantissa, length = np.frexp(least.astype(np.float64))
    found = (32 - length << MANTISSA) + np.maximum((2 * mantissa - 1) * (1 << MANTISSA), 0).astype(np.int64)
    return np.where(least == 0xFFFFFFFF, EMPTY, found).astype(np.uint16).reshape(len(sizes), ROUNDS * BUCKETS)


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets, row by row, from their registers."""
    used = (one != EMPTY) | (other != EMPTY)
    equal = ((one == other) & used).sum(axis=-1) / np.maximum(used.sum(axis=-1), 1)
    return (equal - ACCIDENT) / (1 - ACCIDENT)


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, text = shingle_sets(word_hashes(table["text"], lower=True))
    return shingles, np.bincount(text, minlength=table.num_rows)


def signed(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, a hash of the whole set (null if empty) and its registers."""

    def found(batches):
        for table in cut(batches, "text"):
            shingles, sizes = _sets(table)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
            ends = np.cumsum(sizes)
            rows = registers(shingles, sizes)
            places = np.arange(len(sizes) + 1, dtype=np.int32) * np.int32(2 * rows.shape[1])
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks(), pa.array(sizes), pa.array((sums[ends] - sums[ends - sizes]).view(np.int64), mask=sizes == 0),
                pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(rows)]),
            ], names=["doc_id", "n_shingles", "whole", "registers"])
            give_back()

    return docs.mapInArrow(found, "doc_id long, n_shingles long, whole long, registers binary")


def _with_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of all documents in ``wanted``, and of few others."""
    shared = docs.sparkSession.sparkContext.broadcast(marks_of(wanted, "doc_id"))

    def found(batches):
        for table in cut(batches, "text"):
            table = table.filter(pa.array(is_marked(shared.value, table["doc_id"].to_numpy())))
            shingles, sizes = _sets(table)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), lists], names=["doc_id", "shingles"])
            give_back()

    return docs.mapInArrow(found, "doc_id long, shingles array<long>")


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """Registers of many documents, a row for each one."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of many lists, and where each list begins and how long it is."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes


def _similar(mine: np.ndarray, values: np.ndarray, begins: np.ndarray, sizes: np.ndarray, similar: int) -> np.ndarray:
    """Which of several sets are similar to one."""
    mine = np.sort(mine)
    others = values[ragged(begins, sizes)]
    known = mine[np.minimum(np.searchsorted(mine, others), len(mine) - 1)] == others
    same = np.add.reduceat(known.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * same >= similar * (len(mine) + sizes - same)


def led_links(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs (doc_id, lead) that are similar."""
    left, right = sets.toDF("doc_id", "one", "mine"), sets.toDF("lead", "other", "theirs")

    def verified(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            maybe = estimate(_rows(table["one"]), _rows(table["other"])) >= similar / 100 - MARGIN
            table = table.filter(pa.array(maybe))
            (mine, at, many), (theirs, begins, sizes) = _lists(table["mine"]), _lists(table["theirs"])
            found = [_similar(mine[at[i]:at[i] + many[i]], theirs, begins[i:i + 1], sizes[i:i + 1], similar)[0] for i in range(table.num_rows)]
            yield from table.select(["doc_id", "lead"]).filter(pa.array(found, pa.bool_())).to_batches()

    return pairs.join(left, "doc_id").join(right, "lead").mapInArrow(verified, "doc_id long, lead long")


def _compare(one: pa.Table, other: pa.Table, similar: int) -> pa.Table:
    """Links that join the groups of two blocks of documents, none between groups that others join already."""
    found = []
    if one.num_rows and other.num_rows:
        (mine, at, many), (theirs, begins, sizes) = _lists(one["shingles"]), _lists(other["shingles"])
        rows, others = _rows(one["registers"]), _rows(other["registers"])
        groups, group = np.unique(np.concatenate([one["own"].to_numpy(), other["own"].to_numpy()]), return_inverse=True)
        joined, theirs_group = np.arange(len(groups)), group[one.num_rows:]
        for i, own in enumerate(group[:one.num_rows].tolist()):
            fits = (100 * np.minimum(sizes, many[i]) >= similar * np.maximum(sizes, many[i])) & (joined[theirs_group] != joined[own])
            near = np.flatnonzero(fits)
            near = near[estimate(rows[i], others[near]) >= similar / 100 - MARGIN]
            if len(near):
                near = near[_similar(mine[at[i]:at[i] + many[i]], theirs, begins[near], sizes[near], similar)]
            for hit in np.unique(joined[theirs_group[near]]).tolist():
                found.append((int(groups[own]), int(groups[hit])))
                joined[joined == hit] = joined[own]
    return pa.table({"doc_id": pa.array([a for a, _ in found], pa.int64()), "lead": pa.array([b for _, b in found], pa.int64())})


def links_between_groups(held: DataFrame, groups: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Links (doc_id, lead) that join different groups, each named by its smallest document."""
    held = held.join(groups.toDF("doc_id", "own"), "doc_id", "left").withColumn("own", F.coalesce("own", "doc_id"))
    across = held.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low <> high")
    held = stored(held.join(across.select("key"), "key", "left_semi").select("doc_id", "own", "lead").distinct())
    clusters = components(held, "doc_id", "lead").toDF("doc_id", "cluster")
    docs = stored(held.select("doc_id", "own").distinct().join(clusters, "doc_id").join(sets, "doc_id"))

    sizes = docs.groupBy("cluster", "own").agg(F.sum(F.size("shingles") + _ROW).alias("size"))
    plan = stored(sizes.groupBy("cluster").agg(F.sum("size").alias("all"), F.max(F.struct("size", "own")).alias("main")).select(
        "cluster", F.col("main.own").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.col("all") / BLOCK).cast("int").alias("columns")))
    part = lambda of: F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["cluster", "doc_id", "own", "registers", "shingles", "main", "rows", "columns"]
    left, right = (docs.join(plan, "cluster").select(*columns).toDF(*columns) for _ in range(2))
    loose = left.where("own <> main").select("cluster", "own", "registers", "shingles", part("rows").alias("row"), every("columns").alias("column"))
    whole = right.where("rows > 0").select("cluster", "own", "registers", "shingles", every("rows").alias("row"), part("columns").alias("column"))
    block = ["cluster", "row", "column"]
    compare = lambda one, other: _compare(one, other, similar)
    return loose.groupBy(*block).cogroup(whole.groupBy(*block)).applyInArrow(compare, "doc_id long, lead long")


def resembling(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Per document the size of its shingle set, the smallest ``doc_id`` that links reach, and whether it is that one (``kept``).

    Documents link when their sets of distinct five-word shingles have a Jaccard similarity of
    ``similar`` per cent or more.  Words are lower-cased (A-Z) runs of characters other than
    ASCII white space.  A text of fewer words is one shingle; a null or empty one links with
    nothing.  Two similar documents that no other ones join may be missed with a chance of
    (1 - s ** BUCKETS) ** ROUNDS at similarity s: 8 in ten million at 85 per cent.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = written(signed(docs))
    originals = written(every.where("n_shingles > 0").groupBy("whole").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")))

    # Smaller sets are similar to no other ones.
    large = originals.where(100 * F.col("n_shingles") >= similar * (F.col("n_shingles") + 1))
    width = 2 * BUCKETS
    bands = F.array(*(F.xxhash64(F.lit(number), F.substring("registers", number * width + 1, width)) for number in range(ROUNDS)))
    keys = large.select("doc_id", F.explode(bands).alias("key"))
    leads = keys.groupBy("key").agg(F.min("doc_id").alias("lead"), F.count("*").alias("held")).where("held > 1").drop("held")
    held = written(keys.join(leads, "key"))
    sets = written(large.select("doc_id", "registers").join(_with_shingles(docs, held), "doc_id"))

    groups = stored(components(led_links(held.where("doc_id <> lead").select("doc_id", "lead").distinct(), sets, similar), "doc_id", "lead"))
    more = links_between_groups(held, groups, sets, similar)
    found = components(groups.toDF("doc_id", "lead").unionAll(more), "doc_id", "lead").toDF("doc_id", "component_id")
    named = originals.select("doc_id", "whole").join(found, "doc_id", "left").select("whole", F.coalesce("component_id", "doc_id").alias("component_id"))
    return every.join(named, "whole", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
