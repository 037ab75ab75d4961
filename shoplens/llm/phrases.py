"""Find phrases whose words belong together, by counting n-grams over a prefix-free parse.

Every text is cut into chunks at trigger words, which are chosen by their hash, so the
same passage is cut in the same way wherever it stands.  A chunk reaches over the next
trigger by as many words as an n-gram may need.  Equal chunks are counted once for all
texts, and n-grams are counted in the dictionary of distinct chunks, weighted by how often
each chunk occurs.  An n-gram belongs to the chunk in which it begins before the next
trigger, so words in the overlap count once.

A phrase is no more frequent than any part of it, and most n-grams are rare.  So n-grams
are counted by their hashes, the longest ones only where their parts are marked as frequent
in a bitmap of fixed size; a mark too many costs time, not exactness.  Texts of frequent
ones are then taken from a few of the chunks that hold them.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.marks import is_marked, marks_of
from shoplens.llm.packs import cut, give_back, ragged
from shoplens.llm.storage import written
from shoplens.llm.tokens import mix, powers, raw_bytes

LONGEST = 3  # words of a phrase
LEAST = 10  # times that a phrase occurs
COVERED = 50  # per cent of a phrase's occurrences inside a longer one that make it redundant
TOP = 2000  # phrases of a language
TRIGGER = 32  # one in so many distinct words begins a chunk
SHARES = 256  # parts of the dictionary, of which one names a phrase
UNKNOWN = "und"
PART_BYTES = 2 << 20  # of text that a task counts at once

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_NEXT = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = 12


@dataclass
class Pieces:
    """The words of many texts: their hashes, bytes, texts, and numbers that change where a piece ends."""

    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    last: np.ndarray  # for each text, the number of words up to its end


def split_pieces(column: pa.ChunkedArray) -> Pieces:
    """Lower-case A-Z and cut texts into pieces at punctuation and line breaks, and these into words."""
    data, offsets = raw_bytes(column)
    data = _LOWER[data]
    inside = ~_BETWEEN[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0  # a text's first and last word, whatever stands beside it
    begin[offsets[:-1][filled]], end[offsets[1:][filled] - 1] = inside[offsets[:-1][filled]], inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    last = np.searchsorted(starts, offsets[1:])
    text = np.repeat(np.arange(len(last)), np.diff(last, prepend=0))
    if not len(starts):
        return Pieces(np.zeros(0, np.uint64), data, starts, ends, text, text, last)
    values = np.where(inside, mix(np.arange(1, 257, dtype=np.uint64))[data], np.uint64(0))
    sums = np.add.reduceat(values * powers(_BASE, len(data)), starts)
    hashes = mix(sums * powers(pow(_BASE, -1, 1 << 64), len(data))[starts])
    return Pieces(hashes, data, starts, ends, text, np.cumsum(_ENDS_PIECE[data])[starts] + text, last)


def _joined(words: Pieces, first: np.ndarray, count: np.ndarray) -> pa.Array:
    """Strings of ``count`` words from ``first`` on, with one space between words."""
    every = ragged(first, count)
    sizes = words.ends[every] - words.starts[every]
    places = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int((sizes + 1).sum()), 32, np.uint8)
    text[ragged(places, sizes)] = words.data[ragged(words.starts[every], sizes)]
    begins = places[np.cumsum(count) - count]
    ends = np.append(begins[1:], len(text)) - 1  # without the space behind the last word
    keep = np.ones(len(text), bool)
    keep[ends] = False
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text[keep])]).cast(pa.string())


def parse(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """The dictionary of distinct chunks: ``lang``, ``chunk``, ``own`` (words that n-grams begin at) and ``times``."""

    def chunks(batches):
        for table in cut(batches, "text", PART_BYTES):
            words = split_pieces(table["text"])
            starts = (words.hashes >> np.uint64(20)) % np.uint64(TRIGGER) == 0
            starts[1:] |= np.diff(words.text) != 0
            starts[:1] = True
            first = np.flatnonzero(starts)
            own = np.diff(first, append=len(starts))
            count = np.minimum(own + longest - 1, words.last[words.text[first]] - first)
            begin, end = words.starts[first], words.ends[first + count - 1]
            offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int64)
            flat = words.data[ragged(begin, end - begin)]
            chunk = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            lang = table["lang"].combine_chunks().take(pa.array(words.text[first]))
            yield from pa.table({"lang": lang, "chunk": chunk.cast(pa.string()), "own": pa.array(own, pa.int32())}).to_batches()
            give_back()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    return rows.mapInArrow(chunks, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _ngrams(table: pa.Table, longest: int):
    """Words of the chunks, the salt of their languages, and for each length the places and hashes of the n-grams that count here."""
    words = split_pieces(table["chunk"])
    langs = table["lang"].combine_chunks().dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()], np.uint64)
    salt = salts[langs.indices.to_numpy()][words.text] if len(words.text) else np.zeros(0, np.uint64)
    first = words.last - np.diff(words.last, prepend=0)
    begins = np.arange(len(words.text)) - first[words.text] < table["own"].to_numpy()[words.text]
    rolled, grams = salt, []
    for length in range(1, longest + 1):
        whole = len(words.text) - length + 1
        rolled = mix(rolled[:max(whole, 0)] * _NEXT + words.hashes[length - 1:])
        fits = words.piece[:max(whole, 0)] == words.piece[length - 1:]
        grams.append((np.flatnonzero(fits & begins[:len(fits)]), rolled))
    return words, grams


def _share(words: Pieces) -> np.ndarray:
    """For each word a number below SHARES that its chunk's words decide."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes, dtype=np.uint64)])
    return (mix(np.diff(sums[words.last], prepend=np.uint64(0))) % np.uint64(SHARES)).astype(np.int64)[words.text]


def frequent_grams(chunks: DataFrame, lengths: range, least: int, marks: bytes | None = None) -> DataFrame:
    """Hashes (``gram``) of n-grams that occur ``least`` times, how often (``times``), and the first ``share`` of chunks with them.

    With ``marks``, only n-grams count whose parts are marked.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(marks)

    def counted(batches):
        for table in cut(batches, "chunk", PART_BYTES):
            words, grams = _ngrams(table, lengths[-1])
            found = []
            for length in lengths:
                at, hashes = grams[length - 1]
                if shared.value is not None:
                    parts = is_marked(shared.value, grams[length - 2][1])
                    at = at[parts[at] & parts[at + 1]]
                found.append(np.column_stack([hashes[at].view(np.int64), table["times"].to_numpy()[words.text[at]], _share(words)[at]]))
            rows = np.concatenate(found)
            rows = rows[np.argsort(rows[:, 0])]
            first = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[:1, 0] - 1)) if len(rows) else np.zeros(0, np.int64)
            if len(first):
                sums, share = np.add.reduceat(rows[:, 1], first), np.minimum.reduceat(rows[:, 2], first)
                yield pa.RecordBatch.from_arrays([pa.array(rows[first, 0]), pa.array(sums), pa.array(share)], names=["gram", "times", "share"])
            give_back()

    found = chunks.mapInArrow(counted, "gram long, times long, share long").groupBy("gram")
    return found.agg(F.sum("times").alias("times"), F.min("share").alias("share")).where(F.col("times") >= least)


def phrase_counts(chunks: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Words and phrases (``lang``, ``phrase``) that occur ``least`` times or more, and how often (``times``).

    Two different ones are taken for equal with a chance of about (number of n-grams) ** 2 / 2 ** 65.
    """
    shorter = written(frequent_grams(chunks, range(1, longest), least))
    grams = written(shorter.unionAll(frequent_grams(chunks, range(longest, longest + 1), least, marks_of(shorter, "gram"))))
    in_share = grams.select(F.col("gram").bitwiseXOR(F.shiftleft("share", _SHIFT)).alias("place"))
    shared = chunks.sparkSession.sparkContext.broadcast(marks_of(in_share, "place"))

    def named(batches):
        for table in cut(batches, "chunk", PART_BYTES):
            words, grams = _ngrams(table, longest)
            share = _share(words).view(np.uint64) << np.uint64(_SHIFT)
            for length, (at, hashes) in enumerate(grams, 1):
                at = at[is_marked(shared.value, hashes[at] ^ share[at])]
                gram, place = np.unique(hashes[at], return_index=True)
                at = at[place]
                if len(at):
                    lang = table["lang"].combine_chunks().take(pa.array(words.text[at]))
                    phrase = _joined(words, at, np.full(len(at), length))
                    yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), lang, phrase], names=["gram", "lang", "phrase"])
            give_back()

    names = chunks.mapInArrow(named, "gram long, lang string, phrase string").dropDuplicates(["gram"])
    return names.join(grams, "gram").select("lang", "phrase", "times")


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 whole ** 2 / (left right)), in decimals, as the products may pass 64 bits."""
    wide = lambda count: count.cast("decimal(20,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(whole) * wide(whole)), wide(left) * wide(right))


def collocations(docs: DataFrame, top: int | None = TOP, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED) -> DataFrame:
    """The phrases of 2 to ``longest`` words whose parts stand together most often, ranked for each language.

    Words are lower-cased (A-Z) and never joined over punctuation or line breaks.  A phrase that
    occurs ``a`` times is cut in two at its weakest place, into parts that occur ``l`` and ``r``
    times among the language's ``n`` words; its score is a * a / (l * r) in millionths.  A phrase
    is left out if a longer one holds ``covered`` per cent of its occurrences.  ``top=None``
    returns all phrases.  Documents without a language form one of their own, named ``und``;
    null and empty texts add nothing.
    """
    chunks = written(parse(docs, longest))
    counts = written(phrase_counts(chunks, least, longest))

    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("times").alias("a"), words.alias("words")).where(F.size("words") > 1)
    part = lambda first, count: F.array_join(F.slice("words", first, count), " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.toDF("lang", side, name), ["lang", side])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("count"))
    inner = inner.select("lang", "a", "words", "count", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("count") + 1)).alias("first"))
    longer = inner.groupBy("lang", part(F.col("first"), F.col("count")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < covered * F.col("a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("times") * F.col("own")).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
