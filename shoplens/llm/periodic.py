"""Find stretches of text that repeat the same words over and over.

A run is a stretch whose words recur every ``period`` words, that cannot be made
longer on either side.  Texts are recompressed into a run-length grammar: blocks of
one symbol and then pairs of symbols are replaced by new symbols, in turns, until one
is left.  Equal stretches get the same symbols but for their ends, so how far two
places of a text agree is found by climbing up and down the levels of the grammar
instead of comparing word by word.

A run of period p and length 4 p or more agrees with itself p words on over 3 p words,
so it is met at one of the places 0, 3 p, 6 p, ...  Over all periods these are
n log n places of a text of n words, most of which differ at the first word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.packs import cut, give_back, ragged
from shoplens.llm.tokens import Words, mix, raw_bytes, word_hashes

REPEATS = 4  # times that a run holds its period, at least
SHORTEST = 6  # words of a run, at least
QUERIES = 1 << 20  # places that are looked up in the grammar together

_RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
_FOUND = T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", "string")


@dataclass
class Level:
    """One step of the grammar: its symbols, and where they go on the next level."""

    names: np.ndarray
    parent: np.ndarray  # symbol of the next level that each one belongs to
    first: np.ndarray  # first and last symbol of each one of the next level
    last: np.ndarray
    blocks: bool  # whether blocks of one symbol are replaced here, or else pairs


def grammar(names: np.ndarray) -> list[Level]:
    """Recompress a sequence of symbols until one is left.

    Symbols are named by hashes of what they stand for, so equal stretches have equal
    names wherever they are, and a pair is replaced if the first one's name falls into
    one half of all names and the second one's into the other.
    """
    levels = []
    while len(names) > 1:
        blocks = len(levels) % 2 == 0
        begins = np.ones(len(names), bool)
        if blocks:
            begins[1:] = names[1:] != names[:-1]
        else:
            half = mix(names + np.uint64(len(levels))) & np.uint64(1) == 1
            begins[1:] = half[1:] | ~half[:-1]
        first = np.flatnonzero(begins).astype(np.int32)
        last = np.append(first[1:], np.int32(len(names))) - np.int32(1)
        levels.append(Level(names, np.cumsum(begins, dtype=np.int32) - np.int32(1), first, last, blocks))
        size, head = last - first + 1, names[first]
        with_next = mix(head * np.uint64(3) + np.uint64(1)) + (size.astype(np.uint64) if blocks else names[last])
        names = np.where(size > 1, mix(with_next), head)
    return levels


def agreement(levels: list[Level], one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """For how many symbols from ``one`` and ``other`` on the sequence agrees, forwards (step 1) or backwards (-1).

    The two places of a query must differ, and something must end their agreement on both sides.
    """
    a, b, stopped = one.copy(), other.copy(), np.zeros(len(one), np.int32)
    active = np.arange(len(one))

    def sides(level):
        return (level.first, level.last) if step > 0 else (level.last, level.first)

    for at, level in enumerate(levels):  # up, as long as both places agree
        near, far = sides(level)
        stopped[active] = at
        active = active[level.names[a[active]] == level.names[b[active]]]
        if not len(active):
            break
        x, y = a[active], b[active]
        over_x, over_y = level.parent[x], level.parent[y]
        if level.blocks:
            left_x, left_y = np.abs(far[over_x] - x) + 1, np.abs(far[over_y] - y) + 1
            whole = (near[over_x] == x) & (near[over_y] == y) & (left_x == left_y)
            moved = np.where(whole, 0, np.minimum(left_x, left_y))
            same = left_x == left_y
        else:
            moved = np.where((near[over_x] == x) & (near[over_y] == y), 0, 1)
            same = np.ones(len(active), bool)
        a[active], b[active] = x + step * moved, y + step * moved
        active = active[same]
        a[active], b[active] = level.parent[a[active]], level.parent[b[active]]
    for at in range(int(stopped.max(initial=0)), 0, -1):  # down to the first symbols that differ
        level = levels[at - 1]
        near, far = sides(level)
        active = np.flatnonzero(stopped >= at)
        over_x, over_y = a[active], b[active]
        x, y = near[over_x], near[over_y]
        size = np.minimum(np.abs(far[over_x] - x), np.abs(far[over_y] - y)) + 1 if level.blocks else 1
        moved = np.where(level.names[x] == level.names[y], size, 0)
        a[active], b[active] = x + step * moved, y + step * moved
    return np.abs(a - one)


def _met(names: np.ndarray, period: int, end: int, repeats: int) -> np.ndarray:
    """Places before ``end`` at which a run of this period may be met: one in every (repeats - 1) periods, if its words recur."""
    step = (repeats - 1) * period
    at = np.flatnonzero(names[:end - period:step] == names[period:end:step]) * step
    if len(at):  # half of the stretch that must recur lies on one side
        half = (step + 1) // 2
        after, before = np.minimum(at + half - 1, len(names) - 1 - period), np.maximum(at - half, 0)
        at = at[(names[after] == names[after + period]) | (names[before] == names[before + period])]
    return at


def find_runs(words: Words, repeats: int = REPEATS, shortest: int = SHORTEST) -> tuple[np.ndarray, ...]:
    """All runs of many texts as text, start in the text, length and period, in the order of text, start and period."""
    counts = words.ends - words.begins
    order = np.argsort(-counts, kind="stable")  # for each period, the texts that are long enough stand in front
    counts, total = counts[order], len(words.hashes) + len(order) + 1
    begins = np.cumsum(counts + 1) - counts
    names = mix(np.arange(total, dtype=np.uint64) ^ np.uint64(0xA5A5 << 48))  # something else before, between and after texts
    names[ragged(begins, counts)] = words.hashes[ragged(words.begins[order], counts)]
    found, places, periods, held, levels = [np.zeros((0, 3), np.int64)], [], [], 0, []
    longest = int(counts[0]) // repeats if len(counts) and counts[0] >= shortest else 0
    for period in range(1, longest + 1):
        texts = int(np.searchsorted(-counts, -max(repeats * period, shortest), side="right"))
        at = _met(names, period, int(begins[texts - 1] + counts[texts - 1]), repeats)
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
            held += len(at)
        if held and (held >= QUERIES or period == longest):
            levels = levels or grammar(names)
            one, apart = np.concatenate(places), np.concatenate(periods)
            back = agreement(levels, one - 1, one + apart - 1, -1)
            length = back + agreement(levels, one, one + apart, 1) + apart
            run = length >= np.maximum(repeats * apart, shortest)
            found.append(np.unique(np.column_stack([one - back, length, apart])[run], axis=0))
            places, periods, held = [], [], 0
    runs = np.unique(np.concatenate(found), axis=0)
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)  # the same stretch also recurs every 2, 3, ... periods
    start, length, period = runs[new].T
    at = np.searchsorted(begins, start, side="right") - 1
    text, start = order[at], start - begins[at]
    by_text = np.lexsort((period, start, text))
    return text[by_text], start[by_text], length[by_text], period[by_text]


def periodic_runs(docs: DataFrame, text: str = "text", repeats: int = REPEATS, shortest: int = SHORTEST) -> DataFrame:
    """Add each text's ``runs`` (start, length and period in words) and the text without repeats, ``collapsed``.

    A run has its smallest period, ``repeats`` times that many words at least, and ``shortest``
    words at least.  Words are runs of characters other than ASCII white space, numbered
    from 0; runs stand in the order of start and period.  ``collapsed`` keeps the words that
    no run holds after its first period, joined by one space.  A null or empty text has no
    runs and collapses to an empty one.  Columns that are already called ``runs`` or
    ``collapsed`` are replaced.  Two different words are taken for equal with a chance of
    about (number of words) / 2 ** 64.
    """
    columns = [name for name in docs.columns if name not in _FOUND.names]
    rows = docs.select(*(f"`{name}`" for name in columns))

    def searched(batches):
        for table in cut(batches, text):
            words = word_hashes(table[text])
            of, start, length, period = find_runs(words, repeats, shortest)
            first = words.begins[of] + start
            steps = np.zeros(len(words.hashes) + 1, np.int32)
            np.add.at(steps, first + period, 1)
            np.subtract.at(steps, first + length, 1)
            stays = np.cumsum(steps)[:-1] == 0
            data, offsets = raw_bytes(table[text])
            ends = np.searchsorted(of, np.arange(table.num_rows + 1))
            kept = []
            for at, (begin, end) in enumerate(zip(words.begins.tolist(), words.ends.tolist(), strict=True)):
                whole = data[offsets[at]:offsets[at + 1]].tobytes().split()
                kept.append(b" ".join(compress(whole, stays[begin:end]) if ends[at] < ends[at + 1] else whole))
            runs = pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in (start, length, period)], names=_RUN.names)
            found = table.append_column("runs", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs))
            yield from found.append_column("collapsed", pa.array(kept, pa.binary()).cast(pa.string())).to_batches()
            del table, found
            give_back()

    return rows.mapInArrow(searched, T.StructType([*rows.schema, *_FOUND]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one (of equal ones the first), and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in _RUN.names)), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("longest", F.array_max(order))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
