"""Byte-level BPE encoding and decoding over a table of distinct words.

A corpus repeats its words, and a word's tokens do not depend on its neighbours.
So each distinct word is encoded once, and its ids are joined back to every
position at which it stands.  Decoding joins ids with their pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.packs import exchange, expand, ragged, squeeze

ENCODE_ROWS = 8192


def split_words(texts: list[str], specials: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of all texts, the word at each position, and the number of positions of each text.

    Words are cut before a space that has something other than white space on either
    side: no token of a byte-level vocabulary reaches over such a place.  A text that
    holds longer runs of white space or special tokens is cut with patterns instead.
    """
    after_space, in_full, rows = defaultdict(count().__next__), defaultdict(count().__next__), []
    special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
    for text in texts:
        if any(s in text for s in specials):
            rows.append(None)
            continue
        first, *rest = text.split(" ") if text else (None,)
        row = list(map(after_space.__getitem__, rest))
        rows.append(row if first is None else [-1 - in_full[first], *row])
    odd = {code for word, code in after_space.items() if not word or word[0].isspace()}
    for at, row in enumerate(rows):
        if row is None or odd and not odd.isdisjoint(row):
            parts = special.split(texts[at]) if special else [texts[at]]
            rows[at] = [-1 - in_full[word] for part in parts
                        for word in ([part] if part in specials else re.split(r"(?<=\S)(?= )|(?= \S)", part)) if word]
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    codes = np.fromiter(chain.from_iterable(rows), np.int32, int(counts.sum()))
    codes = np.where(codes < 0, -1 - codes, codes + len(in_full))
    return [*in_full, *(" " + word for word in after_space)], codes, counts


def _by_bucket(words: list[str], buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the words that belong to each bucket, in the words' order."""
    order = pc.array_sort_indices(pa.array(words, pa.string())).to_numpy()
    bucket = pd.util.hash_array(np.array(words, object), categorize=False) % np.uint64(buckets)
    order = order[np.argsort(bucket[order], kind="stable")]
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(words) else ():
        yield int(bucket[part[0]]), part


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file.  A null or
    empty text has no ids; a column that is already called ``ids`` is replaced.
    """
    specials = [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary, whatever the corpus
    schema = T.StructType([*(f for f in docs.schema if f.name != ids), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    texts = lambda table: ["" if x is None else x for x in table[text].to_pylist()]

    def ask(table: pa.Table, buckets: int):
        words, _, _ = split_words(texts(table), specials)
        for bucket, part in _by_bucket(words, buckets):
            yield bucket, squeeze([words[i] for i in part])  # in order, so that they compress well

    def answer(bodies: list[bytes]) -> list[bytes]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.int32
        number = defaultdict(count().__next__)  # of each distinct word
        asked = [np.fromiter(map(number.__getitem__, expand(body)), np.int32) for body in bodies]
        words, many, flat = list(number), [np.zeros(0, np.int32)], [np.zeros(0, kind)]
        del number
        for at in range(0, len(words), ENCODE_ROWS):
            found = [e.ids for e in tokenizer.encode_batch_fast(words[at:at + ENCODE_ROWS], add_special_tokens=False)]
            many.append(np.fromiter(map(len, found), np.int32, len(found)))
            flat.append(np.fromiter(chain.from_iterable(found), kind, int(many[-1].sum())))
        many, flat = np.concatenate(many), np.concatenate(flat)
        starts = np.cumsum(many, dtype=np.int64) - many
        return [squeeze((many[part], flat[ragged(starts[part], many[part])])) for part in asked]

    def finish(table: pa.Table, replies: dict[int, bytes], buckets: int) -> pa.Table:
        words, codes, counts = split_words(texts(table), specials)
        lengths, starts, found, at = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for bucket, part in _by_bucket(words, buckets):
            many, flat = expand(replies[bucket])
            lengths[part] = many
            starts[part] = at + np.cumsum(many) - many
            found.append(flat)
            at += len(flat)
        flat = np.concatenate(found)[ragged(starts[codes], lengths[codes])] if found else np.zeros(0, np.int32)
        ends = np.cumsum(np.concatenate([[0], lengths[codes]]))[np.cumsum(np.concatenate([[0], counts]))]
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
        kept = table.select([name for name in table.column_names if name != ids])
        return kept.append_column(ids, column)

    return exchange(docs, text, ask, answer, finish, schema)


def pieces(tokenizer_json: str) -> list[bytes | None]:
    """The bytes of each id; None where the vocabulary has no such id."""
    spec = json.loads(tokenizer_json)
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}  # a byte-level alphabet
    out: dict[int, bytes] = {i: bytes(byte_of[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    out |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return [out.get(i) for i in range(max(out) + 1)]


def decode(tokens: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that the ids stand for, as ``Tokenizer.decode(ids, skip_special_tokens=False)`` gives it.

    Ids outside the vocabulary stand for nothing, null or no ids for an empty text, and
    bytes that are not UTF-8 for the replacement character.  A column that is already
    called ``text`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(pieces(tokenizer_json))
    schema = T.StructType([*(f for f in tokens.schema if f.name != text), T.StructField(text, T.StringType())])

    def decoded(batches):
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = batch.column(ids).cast(pa.large_list(pa.int64())).fill_null([])
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            known = (flat >= 0) & (flat < len(table))
            joined = table.take(pa.array(np.where(known, flat, 0).astype(np.int64), mask=~known)).fill_null(b"")
            offsets = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
            ends = offsets[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])]
            whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), joined.buffers()[2]])
            try:
                column = whole.cast(pa.string())
            except pa.ArrowInvalid:
                column = pa.array([x.decode("utf-8", "replace") for x in whole.to_pylist()], pa.string())
            kept = [name for name in batch.schema.names if name != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), column], names=[*kept, text])

    return tokens.mapInArrow(decoded, schema)


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document the number of tokens, a digest of its ids and one of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), tokenizer_json).select("doc_id", "ids"), tokenizer_json)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
