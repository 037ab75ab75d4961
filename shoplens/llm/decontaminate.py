"""Find documents that hold passages of a benchmark, even with some words exchanged.

Spaced seeds are masks over consecutive words that ignore some positions.  Where an
ignored word differs, the hash of the others is still the same, so a passage with
exchanged words shares hashes with its original.  Each hit is verified word by word
along its diagonal, and followed to neighbouring diagonals where words are missing or added.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.packs import cut
from shoplens.llm.tokens import Words, mix, word_hashes

#: 1: the word counts, 0: any word will do.
MASKS = ("11101101", "1101100111", "110010110011")
LEAST_WORDS = 8
LEAST_COVER = 0.5
LEAST_SAME = 0.75
LONG = 13  # words that count whatever part of the item they are
SLIP = 3  # words missing or added between two stretches
LEAST_MORE = 4  # equal words of a further stretch

BLOCK_CHARS = 16_000_000
_FILTER_BITS = 22

_FOUND = "doc_id long, item_id long, first int, end int, n_same int, cover double"


def seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The mask's hash at each place where it fits into one text, and those places."""
    count = len(words.hashes) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.full(count, len(mask), np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1":
            rolled *= np.uint64(0xD1342543DE82EF95)
            rolled += words.hashes[at:at + count]
    last = np.repeat(words.ends, words.ends - words.begins)[:count]
    places = np.flatnonzero(np.arange(count) + len(mask) <= last)
    return mix(rolled[places]), places


def best_stretch(same: np.ndarray, least_same: float) -> tuple[int, int]:
    """Longest-scoring stretch in which about ``least_same`` of the words agree."""
    score = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - least_same, -least_same))])
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    return int(np.flatnonzero(score[:end + 1] == low[end])[0]), end


class _Index:
    """Seeds of a block of benchmark items, sorted, behind a small table that turns most other hashes away."""

    def __init__(self, ids: np.ndarray, words: Words):
        self.ids, self.words, self.by_mask = ids, words, []
        for mask in MASKS:
            hashes, places = seeds(words, mask)
            order = np.argsort(hashes)
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_mask.append((hashes[order], places[order], known))

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and in the items that share a seed."""
        for mask, (known_hashes, known_places, known) in zip(MASKS, self.by_mask, strict=True):
            hashes, places = seeds(words, mask)
            maybe = known[hashes >> np.uint64(64 - _FILTER_BITS)]
            hashes, places = hashes[maybe], places[maybe]
            low, high = (np.searchsorted(known_hashes, hashes, side) for side in ("left", "right"))
            many = high - low
            if many.any():
                at = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
                yield np.repeat(places, many), known_places[at]


def _stretch(text: np.ndarray, item: np.ndarray, shift: int, text_from: int, item_from: int) -> tuple[int, int, int]:
    """Best stretch of one diagonal from given places on: its first word and end in the text, and its equal words."""
    begin, end = max(text_from, item_from + shift), min(len(text), len(item) + shift)
    if begin >= end:
        return begin, begin, 0
    same = text[begin:end] == item[begin - shift:end - shift]
    first, last = best_stretch(same, LEAST_SAME)
    return begin + first, begin + last, int(same[first:last].sum())


def _onward(text: np.ndarray, item: np.ndarray, shift: int, end: int) -> list[tuple[int, int, int]]:
    """Further stretches behind one that ends at ``end``, each at most ``SLIP`` diagonals from the one before."""
    found = []
    while True:
        nearest = sorted(range(-SLIP, SLIP + 1), key=abs)
        tried = [(*_stretch(text, item, shift + slip, end, end - shift), shift + slip) for slip in nearest]
        first, last, n_same, to = max(tried, key=lambda stretch: stretch[2])
        if n_same < LEAST_MORE:
            return found
        found.append((first, last, n_same))
        shift, end = to, last


def _verified(index: _Index, doc_ids: np.ndarray, words: Words) -> list[tuple]:
    pairs = [np.column_stack(found) for found in index.hits(words)]
    if not pairs:
        return []
    pairs = np.concatenate(pairs)
    text = np.searchsorted(words.ends, pairs[:, 0], side="right")
    item = np.searchsorted(index.words.ends, pairs[:, 1], side="right")
    # One check for each diagonal: hits of the same text and item with the same shift.
    tries = np.unique(np.column_stack([text, item, pairs[:, 0] - pairs[:, 1]]), axis=0)
    best: dict[tuple[int, int], tuple] = {}
    for text, item, shift in tries.tolist():
        item_begin, text_begin = int(index.words.begins[item]), int(words.begins[text])
        theirs, mine = index.words.hashes[item_begin:int(index.words.ends[item])], words.hashes[text_begin:int(words.ends[text])]
        shift += item_begin - text_begin
        first, last, n_same = _stretch(mine, theirs, shift, 0, 0)
        if n_same < LEAST_WORDS * LEAST_SAME or last - first < LEAST_WORDS:
            continue
        after = _onward(mine, theirs, shift, last)
        before = _onward(mine[::-1], theirs[::-1], len(mine) - len(theirs) - shift, len(mine) - first)
        length = last - first + sum(end - begin for begin, end, _ in after + before)
        n_same += sum(same for _, _, same in after + before)
        cover = n_same / len(theirs)
        if length >= LONG or cover >= LEAST_COVER:
            first, last = len(mine) - before[-1][1] if before else first, after[-1][1] if after else last
            if n_same > best.get((text, item), (0,) * 5)[4]:
                best[text, item] = int(doc_ids[text]), int(index.ids[item]), first, last, n_same, cover
    return list(best.values())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents and the benchmark items whose words they repeat, with the best place of each pair.

    A place is a stretch of at least eight words, three quarters of them equal, with further
    ones beside it where words are missing, added or exchanged.  It counts when its stretches
    have 13 words or cover half of the item.  Words are compared without case (A-Z) and ASCII punctuation.  Null and
    empty texts match nothing, nor do items of fewer than eight words, which chance repeats.
    The benchmark is taken in blocks of a bounded size, each against all documents.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.unionAll, (
        _search(rows, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)) for block in range(blocks)))


def _search(rows: DataFrame, items: DataFrame) -> DataFrame:
    block = items.toArrow()
    words = word_hashes(block["text"], lower=True, plain=True)
    shared = rows.sparkSession.sparkContext.broadcast((block["item_id"].to_numpy(), words.hashes, words.ends))

    def found(batches):
        ids, hashes, ends = shared.value
        index = _Index(ids, Words(hashes, ends))
        names = ["doc_id", "item_id", "first", "end", "n_same", "cover"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
        for table in cut(batches, "text"):
            out = _verified(index, table["doc_id"].to_numpy(), word_hashes(table["text"], lower=True, plain=True))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names=names)

    return rows.mapInArrow(found, _FOUND)
