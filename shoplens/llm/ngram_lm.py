"""Score texts with a word n-gram model in the form of a weighted backoff automaton.

A state is the context that the last words form.  An arc leaves it for each n-gram seen
in training; for other words a failure arc leads to the state of the shorter context, and
its weight is the share of probability that the context leaves to the shorter one:

    p(w | h) = (count(h w) + rest * p(w | shorter h)) / (count(h) + rest)
    rest     = spread * count(h) + strength

The last state is the empty context, whose arcs are word frequencies with half a count
added, for one unseen word too.  Counts come from all training texts.

Each pack of texts builds the part of the automaton that its own n-grams can reach, and one
traversal from left to right carries the state and adds the weights of the arcs it takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.packs import bucket_count, cut, exchange, expand, squeeze
from shoplens.llm.tokens import by_bucket, gather, mix, word_hashes

ORDER = 3
SPREAD = 3.0
STRENGTH = 2.0

HELD = 1 << 21  # distinct words that a task gathers before it sends them
STRETCH = 1 << 16  # tokens whose arcs are unpacked at a time

_END = np.uint64(0x51ED270B0A1F2C3D)
_STEP = np.uint64(0x2545F4914F6CDD1D)
#: Longer n-grams are told apart by 56 bits, which takes a sixth less room: two of ten billion are mixed up with a chance of one in seven million.
_KEPT = np.uint64(0xFFFFFFFFFFFFFF00)
_OUT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words followed by one end, and where each text ends."""
    words = word_hashes(table["text"], lower=True)
    ends = words.ends + np.arange(1, len(words.ends) + 1)
    tokens = np.full(len(words.hashes) + len(ends), _END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends - 1] = False
    tokens[is_word] = words.hashes
    return tokens, ends


def _grams(tokens: np.ndarray, ends: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order`` the hash of the n-gram that ends at each token; 0 where the text is shorter."""
    place = np.arange(len(tokens)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
    grams = [tokens]
    for n in range(2, order + 1):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = mix(grams[-1][:-1] * _STEP + tokens[1:]) & _KEPT
        longer[place < n - 1] = 0
        grams.append(longer)
    return grams


def _keys(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, their counts in the pack's training texts, the number of each place's n-gram, and texts' ends."""
    tokens, ends = _tokens(table)
    grams = np.concatenate(_grams(tokens, ends, order))
    keys, number = np.unique(grams, return_inverse=True)
    train = np.repeat(~table["held_out"].to_numpy(), np.diff(ends, prepend=0))
    counts = np.bincount(number[np.tile(train, order)], minlength=len(keys))
    return keys, counts.astype(np.int64), number.reshape(order, -1), ends


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of training tokens and of distinct ones, over all texts."""
    buckets = bucket_count(docs, "text")

    def sent(keys: np.ndarray, tokens: int) -> pa.RecordBatch:
        parts = by_bucket(keys, buckets)
        return pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in parts], pa.int32()), pa.array(([tokens] + [0] * len(parts))[:len(parts)], pa.int64()),
             pa.array([squeeze((keys[part],), level=1) for _, part in parts], pa.binary())], names=["bucket", "tokens", "body"])

    def distinct(batches):
        keys, count = np.zeros(0, np.uint64), 0
        for table in cut(batches, "text"):
            tokens, ends = _tokens(table)
            train = tokens[np.repeat(~table["held_out"].to_numpy(), np.diff(ends, prepend=0))]
            keys, count = np.union1d(keys, train), count + len(train)
            if len(keys) > HELD:
                yield sent(keys, count)
                keys, count = keys[:0], 0
        yield sent(keys, count)

    def counted(table: pa.Table) -> pa.Table:
        keys = np.concatenate([expand(body)[0] for body in table["body"].to_pylist()])
        return pa.table({"tokens": pa.array([sum(table["tokens"].to_pylist())], pa.int64()), "kinds": pa.array([len(np.unique(keys))], pa.int64())})

    found = docs.mapInArrow(distinct, "bucket int, tokens long, body binary").repartition(buckets, "bucket")
    found = found.groupBy("bucket").applyInArrow(counted, "tokens long, kinds long")
    tokens, kinds = found.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    return tokens, kinds


def automaton(counts: np.ndarray, number: np.ndarray, floor: float, spread: float, strength: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the arcs that each token may take from the states of 0, 1, ... words before it.

    ``counts`` has how often each n-gram was seen and ``number[n]`` the n-gram of n + 1 words that
    ends at each token.  The first result is the arc that reads the token (0 where the state has none),
    the second the failure arc to the state of one word less.
    """
    chance = (counts + 0.5) / floor
    arcs, falls = np.zeros(number.shape), np.zeros(number.shape)
    arcs[0] = np.log10(chance[number[0]])
    for n in range(1, len(number)):
        at = np.flatnonzero(counts[number[n]])
        gram, state, shorter = number[n][at], number[n - 1][at - 1], number[n - 1][at]
        rest = spread * counts[state] + strength
        chance[gram] = (counts[gram] + rest * chance[shorter]) / (counts[state] + rest)
        arcs[n][at] = np.log10(chance[gram])
        states = counts[number[n - 1][:-1]]
        rest = spread * states + strength
        falls[n][1:] = np.log10(rest / (states + rest))
    return arcs, falls


def traverse(arcs: np.ndarray, falls: np.ndarray, known: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Log10 probability of every token; the state is the number of words before it that the model knows as a context."""
    found, state, longest = np.zeros(len(last)), 0, len(arcs) - 1
    for at in range(0, len(last), STRETCH):
        here = slice(at, at + STRETCH)
        arc, fall, weights = arcs[:, here].tolist(), falls[:, here].tolist(), []
        for i, (seen, end) in enumerate(zip(known[here].tolist(), last[here].tolist(), strict=True)):
            weight = 0.0
            while state and not arc[state][i]:
                weight += fall[state][i]
                state -= 1
            weights.append(weight + arc[state][i])
            if end or not seen:
                state = 0
            elif state < longest:
                state += 1
        found[here] = weights
    return found


def score(docs: DataFrame, held_out: Column, order: int = ORDER,
          spread: float = SPREAD, strength: float = STRENGTH) -> DataFrame:
    """Log10 probability of every text under a model of the texts that aren't held out.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space; every
    text ends with one more token, so a null or empty text is that token alone.  ``base_score``
    is the same under word frequencies alone.  Without training texts, every token is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    total, kinds = corpus_size(rows)
    floor = total + 0.5 * (kinds + 1)

    def ask(table: pa.Table, buckets: int):
        keys, counts, _, _ = _keys(table, order)
        for bucket, part in by_bucket(keys, buckets):
            yield bucket, squeeze((keys[part], counts[part]), level=1)

    def answer(bodies: list[bytes]) -> list[bytes]:
        asked = [expand(body) for body in bodies]
        order_, begins, group = gather([keys for keys, _ in asked])
        counts = np.concatenate([part for _, part in asked])
        counts[order_] = np.add.reduceat(counts[order_], begins)[group]
        return [squeeze((part,), level=1) for part in np.split(counts, np.cumsum([len(k) for k, _ in asked])[:-1])]

    def finish(table: pa.Table, replies: dict[int, bytes], buckets: int) -> pa.Table:
        keys, _, number, ends = _keys(table, order)
        counts = np.zeros(len(keys), np.int64)
        for bucket, part in by_bucket(keys, buckets):
            counts[part] = expand(replies[bucket])[0]
        counts[keys == 0] = 0  # no n-gram: the text had fewer words so far
        known, last = counts[number[0]] > 0, np.zeros(number.shape[1], bool)
        last[ends - 1] = True
        arcs, falls = automaton(counts, number, floor, spread, strength)
        begins = np.concatenate([[0], ends[:-1]])
        sums = lambda values: np.add.reduceat(values, begins)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"],
            "n_tokens": pa.array(np.diff(ends, prepend=0), pa.int64()),
            "n_known": pa.array(sums(known.astype(np.int64)), pa.int64()),
            "train_tokens": pa.array(np.full(len(ends), total), pa.int64()),
            "base_score": pa.array(sums(arcs[0]), pa.float64()),
            "score": pa.array(sums(traverse(arcs, falls, known, last)), pa.float64()),
        })

    return exchange(rows, "text", ask, answer, finish, _OUT)
