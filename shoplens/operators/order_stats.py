"""Exact order statistics without a global sort.

A global ``Window.orderBy`` or an exact ``percentile`` funnels every row
through one task.  Quartile tiers, a median and a 99th percentile only need
the rows at a few positions of a sorted order.  ``rows_at_positions`` finds
those of several orders over one table together:

1. While the stretches of the orders that hold a wanted position have more
   than ``LOCAL_ROWS`` rows, about ``SAMPLE_ROWS`` rows of each stretch are
   sampled, and two of them are chosen that should enclose the position.
2. One aggregate counts, for all stretches, what lies before and at the chosen
   rows.  The position is then at one of them, or in a shorter stretch.
3. The rows of the stretches that are left are fetched, and the positions are
   read from a local sort.

A sample only affects how fast stretches shrink, never the answer.  Each pass
costs two small jobs however many columns and positions are wanted, and what
comes to the driver is bounded by the two constants.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cmp_to_key
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 4096
LOCAL_ROWS = 32_768


@dataclass(frozen=True)
class SortKey:
    name: str
    ascending: bool = True
    nulls_last: bool = True


@dataclass(frozen=True)
class Ranking:
    """An order of a table's rows and the 0-based positions wanted in it, given the number of rows.

    A row counts ``weight`` times; rows without a weight are left out.
    """

    keys: Sequence[SortKey]
    positions: Callable[[int], Sequence[int]]
    weight: Column | None = None


@dataclass(frozen=True)
class Located:
    """The sort-key values at a position, with the weight strictly below them and at them."""

    value: Any
    below: int
    at: int


@dataclass
class _Stretch:
    """Rows strictly between two rows of a ranking (None: no bound) that hold a wanted position."""

    name: str
    position: int
    low: tuple | None
    high: tuple | None
    below: int
    weight: int
    rows: int

    @property
    def place(self) -> tuple:
        return self.name, self.low, self.high


def _after(c: Column, v: Any, key: SortKey) -> Column:
    """True when c comes strictly after v in this key's order."""
    if v is None:
        return F.lit(False) if key.nulls_last else c.isNotNull()
    beyond = (c > F.lit(v)) if key.ascending else (c < F.lit(v))
    if key.nulls_last:
        return c.isNull() | beyond
    return F.coalesce(beyond, F.lit(False))


def _compare(a: Sequence[Any], b: Sequence[Any], keys: Sequence[SortKey]) -> int:
    """Three-way comparison of two key tuples in the multi-column order."""
    for x, y, key in zip(a, b, keys):
        if x == y:
            continue
        if x is None or y is None:
            x_first = (y is None) == key.nulls_last
            return -1 if x_first else 1
        smaller = x < y
        return (-1 if smaller else 1) if key.ascending else (1 if smaller else -1)
    return 0


def after_row(keys: Sequence[SortKey], boundary: Sequence[Any]) -> Column:
    """True when a row comes strictly after the boundary in the multi-column order."""
    result = F.lit(False)
    same = F.lit(True)
    for key, v in zip(keys, boundary):
        c = F.col(key.name)
        result = result | (same & _after(c, v, key))
        same = same & c.eqNullSafe(F.lit(v))
    return result


def _at_row(keys: Sequence[SortKey], row: Sequence[Any]) -> Column:
    same = F.lit(True)
    for key, v in zip(keys, row):
        same = same & F.col(key.name).eqNullSafe(F.lit(v))
    return same


def _inside(keys: Sequence[SortKey], stretch: _Stretch) -> Column:
    within = F.lit(True)
    if stretch.low is not None:
        within = within & after_row(keys, stretch.low)
    if stretch.high is not None:
        within = within & ~after_row(keys, stretch.high) & ~_at_row(keys, stretch.high)
    return within


def _summed(rows: list[tuple], keys: Sequence[SortKey]) -> list[tuple[tuple, float]]:
    """Sorted distinct key values with their total weights, from (values, weight) pairs."""
    totals: dict[tuple, float] = {}
    for value, weight in rows:
        totals[value] = totals.get(value, 0) + weight
    return sorted(totals.items(), key=cmp_to_key(lambda a, b: _compare(a[0], b[0], keys)))


def _holding(entries: list[tuple[tuple, float]], position: float) -> tuple | None:
    """The value at a position of sorted weighted values; None before the first and after the last one."""
    if position < 0:
        return None
    for value, weight in entries:
        if position < weight:
            return value
        position -= weight
    return None


def _weights(rankings: dict[str, Ranking]) -> dict[str, Column]:
    one = F.lit(1).cast("bigint")
    return {name: one if r.weight is None else F.coalesce(r.weight.cast("bigint"), F.lit(0)) for name, r in rankings.items()}


def _fetch(df: DataFrame, rankings: dict[str, Ranking], chosen: dict[tuple, tuple[_Stretch, Column]]) -> dict[tuple, list[tuple]]:
    """Key values and weights of the rows that a condition chooses, for each stretch."""
    weights = _weights(rankings)
    names = sorted({key.name for stretch, _ in chosen.values() for key in rankings[stretch.name].keys})
    flags = [(condition & (weights[stretch.name] > 0)).alias(f"_in{i}") for i, (stretch, condition) in enumerate(chosen.values())]
    used = sorted({stretch.name for stretch, _ in chosen.values()})
    picked = df.select(*names, *(weights[name].alias(f"_w{used.index(name)}") for name in used), *flags)
    any_flag = F.lit(False)
    for i in range(len(flags)):
        any_flag = any_flag | F.col(f"_in{i}")
    table = picked.where(any_flag).toArrow().to_pydict()
    found = {}
    for i, (place, (stretch, _)) in enumerate(chosen.items()):
        columns = [table[key.name] for key in rankings[stretch.name].keys]
        rows = zip(table[f"_in{i}"], zip(*columns), table[f"_w{used.index(stretch.name)}"])
        found[place] = [(value, weight) for inside, value, weight in rows if inside]
    return found


def rows_at_positions(df: DataFrame, rankings: dict[str, Ranking]) -> dict[str, tuple[int, dict[int, Located]]]:
    """For each ranking the number of its rows and the rows at the wanted positions.

    ``df`` should be stored (see ``materialize``), because each pass reads it again.
    """
    weights = _weights(rankings)
    totals = df.agg(*(F.sum(w).alias(f"w{i}") for i, w in enumerate(weights.values())),
                    *(F.count_if(w > 0).alias(f"n{i}") for i, w in enumerate(weights.values()))).first()
    out: dict[str, tuple[int, dict[int, Located]]] = {}
    stretches: list[_Stretch] = []
    for i, (name, ranking) in enumerate(rankings.items()):
        weight = int(totals[f"w{i}"] or 0)
        out[name] = weight, {}
        wanted = sorted(set(ranking.positions(weight))) if weight else []
        stretches += [_Stretch(name, int(p), None, None, 0, weight, totals[f"n{i}"]) for p in wanted]

    while sum({s.place: s.rows for s in stretches}.values()) > LOCAL_ROWS:
        stretches = _narrowed(df, rankings, stretches, out)

    chosen = {s.place: (s, _inside(rankings[s.name].keys, s)) for s in stretches}
    fetched = _fetch(df, rankings, chosen) if chosen else {}
    local = {place: _summed(rows, rankings[place[0]].keys) for place, rows in fetched.items()}
    for s in stretches:
        running = s.below
        for value, weight in local[s.place]:
            if s.position < running + weight:
                out[s.name][1][s.position] = Located(value, running, weight)
                break
            running += weight
    return out


def _narrowed(df: DataFrame, rankings: dict[str, Ranking], stretches: list[_Stretch], out: dict) -> list[_Stretch]:
    """Shorter stretches around the same positions; positions that are found go to ``out``."""
    weights, sampled = _weights(rankings), {}
    for s in stretches:
        chance = weights[s.name] * F.lit(SAMPLE_ROWS / s.weight)
        sampled[s.place] = (s, _inside(rankings[s.name].keys, s) & (F.rand() < chance))
    samples = _fetch(df, rankings, sampled)

    bounds, sums = [], []
    for s in stretches:
        keys, least = rankings[s.name].keys, s.weight / SAMPLE_ROWS
        entries = _summed([(value, max(weight, least)) for value, weight in samples[s.place]], keys)
        scale = sum(weight for _, weight in entries) / s.weight if entries else 1
        at, margin = (s.position - s.below + 0.5) * scale, 2 * s.weight * scale / SAMPLE_ROWS ** 0.5
        pair = [_holding(entries, at - margin), _holding(entries, at + margin)]
        inside = _inside(keys, s)
        for bound in pair:
            if bound is not None:
                upto, same = inside & ~after_row(keys, bound), inside & _at_row(keys, bound)
                sums += [F.sum(F.when(upto, weights[s.name])).alias(f"s{len(sums)}"), F.sum(F.when(same, weights[s.name])).alias(f"s{len(sums) + 1}")]
        bounds.append(pair)
    counted = iter(df.agg(*sums).first() if sums else ())

    left = []
    for s, pair in zip(stretches, bounds):
        low, high, below, end, found = s.low, s.high, s.below, s.below + s.weight, None
        for bound in pair:
            if bound is None:
                continue
            upto, same = s.below + int(next(counted) or 0), int(next(counted) or 0)
            if upto - same <= s.position < upto:
                found = Located(bound, upto - same, same)
            elif s.position >= upto and upto >= below:
                low, below = bound, upto
            elif s.position < upto - same and upto - same <= end:
                high, end = bound, upto - same
        if found:
            out[s.name][1][s.position] = found
        else:
            left.append(_Stretch(s.name, s.position, low, high, below, end - below, min(s.rows, end - below)))
    return left


# ----------------------------------------------------------------------------------------
# Quantiles and bins.

def histogram(df: DataFrame, value: Column | str) -> DataFrame:
    """(v, w): each distinct non-null value and how many rows hold it."""
    value = F.col(value) if isinstance(value, str) else value
    return (df.where(value.isNotNull()).groupBy(value.alias("v"))
            .agg(F.count(F.lit(1)).alias("w")))


def quartile_positions(n: int, bins: int = 4) -> list[int]:
    """Positions floor(k (n - 1) / bins), k = 1 .. bins - 1, of the edges between equal bins."""
    return [(k * (n - 1)) // bins for k in range(1, bins)]


def median_positions(n: int) -> list[int]:
    """The middle position, or the two middle ones."""
    return [(n - 1) // 2, n // 2]


def quantile_positions(q: float) -> Callable[[int], list[int]]:
    """The positions on either side of (n - 1) q, between which a quantile is interpolated."""
    return lambda n: [int((n - 1) * q // 1), min(int((n - 1) * q // 1) + 1, n - 1)]


def lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation between a and b, stable at both ends."""
    diff = b - a
    if t >= 0.5:
        return b - diff * (1 - t)
    return a + diff * t


def quantile_of(n: int, found: dict[int, Located], q: float) -> float | None:
    """The interpolated quantile from the rows at its ``quantile_positions``; None of no rows."""
    if n <= 0:
        return None
    low, high = quantile_positions(q)(n)
    return lerp(float(found[low].value[0]), float(found[high].value[0]), (n - 1) * q - low)


def median_of(n: int, found: dict[int, Located]) -> float | None:
    """The middle value, or the mean of the two middle ones; None of no rows."""
    if n <= 0:
        return None
    low, high = median_positions(n)
    return (float(found[low].value[0]) + float(found[high].value[0])) / 2.0


def edges_of(n: int, found: dict[int, Located], bins: int = 4) -> list[tuple | None]:
    """The rows at the edges between equal bins, in order; None of no rows."""
    return [found[p].value for p in quartile_positions(n, bins)] if n > 0 else [None] * (bins - 1)


def rank_bin(value: Column, edges: Sequence[Any]) -> Column:
    """Bin 1 .. len(edges) + 1 of a value against frozen edges.

    With r the 1-based minimum rank among n values, the bin
    max(1, ceil(bins (r - 1) / (n - 1))) equals 1 + the number of edges
    x[floor(k (n - 1) / bins)] that the value exceeds, so equal values share
    a bin, and n = 1 gives bin 1.  Null stays null.
    """
    if any(e is None for e in edges):
        return F.lit(None).cast("int")
    total = F.lit(1)
    for e in edges:
        total = total + F.when(value > F.lit(e), 1).otherwise(0)
    return F.when(value.isNotNull(), total.cast("int"))


def position_bin(keys: Sequence[SortKey], boundaries: Sequence[Sequence[Any]]) -> Column:
    """1 + the number of boundary rows a row comes after."""
    total = F.lit(1)
    for b in boundaries:
        total = total + F.when(after_row(keys, b), 1).otherwise(0)
    return total.cast("int")


# ----------------------------------------------------------------------------------------
# Ordinal rank of every row.

def ordinal_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Append ``name``: each row's 1-based position in the given order (row_number semantics).

    The rows are range-partitioned on the sort order (Spark samples split
    points on all sort keys, so a hot leading value is split by the later
    keys), sorted within each partition, and numbered by partition offset
    plus position.  The numbered partitions are stored before counting so
    the counts and positions come from the same partitioning.  Give a total
    order (end with a unique key) for a deterministic result; rows equal in
    every key take consecutive ranks in an unspecified order.
    """
    from shoplens.operators.materialize import materialize

    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stable = materialize(df)
    ranged = stable.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    tagged = materialize(ranged.select(
        "*", pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)).alias("_pos")))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_pid", F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_pos") + 1).alias(name))


def running_sums(df: DataFrame, within: Sequence[str], order: Sequence[Column], columns: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Append ``<column>_so_far``: the sum over all rows of the group ``within`` up to this one.

    Rows are range-partitioned on group and order and summed within each partition; the
    totals of the partitions before are then added, one row for each group and partition.
    The order should be total within a group, and group values not null.
    """
    from shoplens.operators.materialize import materialize

    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *(F.col(c) for c in within), *order)
    tagged = materialize(ranged.withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(*within, "_pid").agg(*(F.sum(c).alias(c) for c in columns)).select(
        *within, "_pid", *(F.sum(c).over(before).alias(f"_before_{c}") for c in columns))
    here = Window.partitionBy("_pid", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.select("*", *(F.sum(c).over(here).alias(f"_here_{c}") for c in columns))
    return summed.join(F.broadcast(offsets), [*within, "_pid"]).select(
        *df.columns, *((F.col(f"_here_{c}") + F.coalesce(f"_before_{c}", F.lit(0))).alias(f"{c}_so_far") for c in columns))
