"""Answer questions about all documents without shuffling their words one by one.

Counting words, windows or n-grams over a corpus and bringing the result back
to every document would shuffle one row per word, twice.  Here the documents
are cut into packs of a few megabytes.  Each pack sends its distinct keys to
buckets by hash, a bucket sees a key's entries from all packs and answers each
pack, and the pack meets its answers again.  A key held by a third of all
documents sends one entry per pack, so no bucket grows with it, and the texts
are shuffled once, compressed.

Packs are cut by the order of the rows, so the documents must come from a table
(or a checkpoint), which Spark reads in the same order each time.
"""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACK_BYTES = 4 << 20
BUCKET_BYTES = 64 << 20
LEVEL = 6  # of zstd: a step slower than the default, and a tenth smaller

_KEYED = "pack long, bucket int, body binary"


def give_back() -> None:
    """Return freed memory to the system: Spark keeps Python workers alive for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def squeeze(values: object, level: int = LEVEL) -> bytes:
    """Compress any picklable value; arrays of eight-byte numbers by byte planes, which suits sorted ones."""
    def planes(value):
        if isinstance(value, np.ndarray) and value.dtype.itemsize == 8:
            return value.dtype.str, value.view(np.uint8).reshape(-1, 8).T.tobytes()
        return value
    if isinstance(values, tuple):
        values = tuple(planes(value) for value in values)
    return zstandard.ZstdCompressor(level=level).compress(pickle.dumps(values, protocol=5))


def expand(body: bytes) -> object:
    """The value that ``squeeze`` compressed."""
    def whole(value):
        if isinstance(value, tuple):
            kind, data = value
            return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()
        return value
    values = pickle.loads(zstandard.ZstdDecompressor().decompress(body))
    return tuple(whole(value) for value in values) if isinstance(values, tuple) else values


def cut(batches: Iterable[pa.RecordBatch], column: str, limit: int = PACK_BYTES) -> Iterator[pa.Table]:
    """Deal a task's rows into tables of at most ``limit`` text bytes, or one longer row.

    The cuts depend on the rows alone, not on how they arrive in batches.
    """
    held, room = [], limit
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64) + 16)
        at, before = 0, 0
        while at < len(ends):
            to = int(np.searchsorted(ends, before + room, side="right"))
            if to == at and not held:
                to += 1
            if to > at:
                held.append(batch.slice(at, to - at))
                room -= int(ends[to - 1]) - before
                at, before = to, int(ends[to - 1])
            if at < len(ends):
                yield pa.Table.from_batches(held)
                held, room = [], limit
    if held:
        yield pa.Table.from_batches(held)


def _numbered(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.Table]]:
    first = TaskContext.get().partitionId() << 32
    for number, table in enumerate(cut(batches, column)):
        yield first + number, table
        del table
        give_back()


def _stored(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def bucket_count(docs: DataFrame, column: str) -> int:
    """Number of buckets, and of tasks, that the texts are worth."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def exchange(
    docs: DataFrame,
    column: str,
    ask: Callable[[pa.Table, int], Iterable[tuple[int, bytes]]],
    answer: Callable[[list[bytes]], list[bytes]],
    finish: Callable[[pa.Table, dict[int, bytes], int], pa.Table],
    schema: T.StructType | str,
) -> DataFrame:
    """Let every pack of documents ask all others about its keys.

    ``ask(pack, buckets)`` yields (bucket, body) for the buckets that the pack has
    keys for, ``answer(bodies)`` takes what a bucket got from all packs and gives one
    reply for each, and ``finish(pack, replies by bucket, buckets)`` makes the pack's result.
    There is a bucket for every ``BUCKET_BYTES`` of text, and at least one for each shuffle
    partition, so more text makes more tasks, not larger ones.
    """
    buckets = bucket_count(docs, column)

    def asked(batches):
        for pack, table in _numbered(batches, column):
            sent = list(ask(table, buckets))
            if sent:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pack] * len(sent), pa.int64()), pa.array([b for b, _ in sent], pa.int32()),
                     pa.array([body for _, body in sent], pa.binary())], names=["pack", "bucket", "body"])

    def answered(table: pa.Table) -> pa.Table:
        replies = answer(table["body"].to_pylist())
        give_back()
        return table.set_column(2, "body", pa.array(replies, pa.binary()))

    def stored(batches):
        for pack, table in _numbered(batches, column):
            yield pa.RecordBatch.from_arrays([pa.array([pack], pa.int64()), pa.array([_stored(table)], pa.binary())],
                                             names=["pack", "body"])

    def finished(packs: pa.Table, replies: pa.Table) -> pa.Table:
        if packs.num_rows != 1:
            raise RuntimeError("the documents changed between two passes; write them to a table or checkpoint first")
        with pa.ipc.open_stream(packs["body"][0].as_buffer()) as reader:
            table = reader.read_all()
        result = finish(table, dict(zip(replies["bucket"].to_pylist(), replies["body"].to_pylist(), strict=True)), buckets)
        give_back()
        return result

    replies = docs.mapInArrow(asked, _KEYED).repartition(buckets, "bucket").groupBy("bucket").applyInArrow(answered, _KEYED)
    replies = replies.repartition(buckets, "pack")
    packs = docs.mapInArrow(stored, "pack long, body binary").repartition(buckets, "pack")
    return packs.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(finished, schema)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges that begin at ``starts`` and have ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
