"""Remove passages that stand earlier in the corpus.

Every run of ``window`` words is hashed with a Rabin-Karp rolling hash and the
hashes are gathered over the whole corpus.  A run that also starts earlier (in a
document with a smaller id, or earlier in the same one) is a repeat; repeats that
touch or overlap merge into maximal intervals, which are taken out.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.packs import exchange, expand, squeeze
from shoplens.llm.tokens import Words, by_bucket, gather, raw_bytes, windows, word_hashes

WINDOW = 20
RANGE_RUNS = 1 << 18  # runs compared at once

_FOUND = T.StructType().add("kept", "string").add("n_words", "long").add("n_removed", "long").add(
    "removed", T.ArrayType(T.StructType().add("first", "integer").add("end", "integer")))


def _runs(table: pa.Table, window: int) -> tuple[pa.Table, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pack in the order of its ids, its words, its runs' starts sorted by hash, and where each distinct hash begins."""
    ids = table["doc_id"].to_numpy().astype(np.int64)
    if (np.diff(ids) < 0).any():
        table, ids = table.take(np.argsort(ids, kind="stable")), np.sort(ids)
    words = word_hashes(table["text"])
    hashes, starts = windows(words, window)
    order = np.argsort(hashes, kind="stable")
    hashes, starts = hashes[order], starts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = np.diff(hashes) != 0
    return table, words, starts, new, hashes[new], ids[words.text[starts[new]]]


def _seen_earlier(bodies: list[bytes]) -> list[bytes]:
    """For each pack's sorted hashes with their first ids, one bit each: does another pack hold it in an earlier document?

    Hashes are compared range by range, so that little more than the packs themselves is in memory.
    """
    asked = [expand(body) for body in bodies]
    longest = max((hashes for hashes, _ in asked), key=len)
    steps = sum(len(hashes) for hashes, _ in asked) // RANGE_RUNS + 1
    cuts = longest[np.arange(1, steps) * len(longest) // steps]
    bounds = [[0, *np.searchsorted(hashes, cuts).tolist(), len(hashes)] for hashes, _ in asked]
    late = [np.zeros(len(hashes), bool) for hashes, _ in asked]
    for step in range(steps):
        parts = [slice(bound[step], bound[step + 1]) for bound in bounds]
        order, begins, group = gather([hashes[part] for (hashes, _), part in zip(asked, parts, strict=True)])
        if not len(order):
            continue
        first = np.concatenate([ids[part] for (_, ids), part in zip(asked, parts, strict=True)])
        found = np.zeros(len(first), bool)
        found[order] = first[order] > np.minimum.reduceat(first[order], begins)[group]
        ends = np.cumsum([part.stop - part.start for part in parts])
        for mine, part, bits in zip(late, parts, np.split(found, ends[:-1]), strict=True):
            mine[part] = bits
    return [squeeze(np.packbits(mine)) for mine in late]


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add the words that stay (``kept``, joined by one space) and the intervals of words taken out (``removed``).

    The numbers of words are in ``n_words`` and ``n_removed``; columns of these names are replaced.
    ``docs`` needs a unique ``doc_id`` and a ``text``.  Words are runs of characters other
    than ASCII white space.  A null or empty text has no words, a text of fewer than
    ``window`` words loses none.  The first of several equal passages stays.  Two different
    runs are taken for equal with a chance of about (number of runs) / 2 ** 64.
    """

    def ask(table: pa.Table, buckets: int):
        _, _, _, _, hashes, first = _runs(table, window)
        for bucket, part in by_bucket(hashes, buckets):
            yield bucket, squeeze((hashes[part], first[part]), level=1)

    def finish(table: pa.Table, replies: dict[int, bytes], buckets: int) -> pa.Table:
        table, words, starts, new, hashes, _ = _runs(table, window)
        late = np.zeros(len(hashes), bool)
        for bucket, part in by_bucket(hashes, buckets):
            late[part] = np.unpackbits(expand(replies[bucket]), count=part.stop - part.start)
        repeats = starts[~new | late[np.cumsum(new) - 1]] if len(starts) else starts
        steps = np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(steps, repeats, 1)
        np.subtract.at(steps, repeats + window, 1)
        gone = np.cumsum(steps)[:-1] > 0
        data, offsets = raw_bytes(table["text"])
        kept, removed = [], []
        for text, (begin, end) in enumerate(zip(words.begins.tolist(), words.ends.tolist(), strict=True)):
            mine, all_words = gone[begin:end], data[offsets[text]:offsets[text + 1]].tobytes().split()
            spans = np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2) if mine.any() else ()
            kept.append(b" ".join(compress(all_words, ~mine) if len(spans) else all_words))
            removed.append([{"first": int(a), "end": int(b)} for a, b in spans])
        total = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({name: table[name] for name in columns} | {
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(words.ends - words.begins, pa.int64()),
            "n_removed": pa.array(total[words.ends] - total[words.begins], pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
        })

    columns = [name for name in docs.columns if name not in _FOUND.names]
    rows = docs.select(*(f"`{name}`" for name in columns))
    return exchange(rows, "text", ask, _seen_earlier, finish, T.StructType([*rows.schema, *_FOUND]))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document how many words it has and loses, and a digest of what stays."""
    return drop_repeats(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
