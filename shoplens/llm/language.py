"""Language identification: known words first, then ever shorter character n-grams.

Each language has the log frequencies of its words and of the character n-grams in
them.  A known word counts with its own frequency; an unknown one with those of its
longest n-grams that any language knows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.packs import give_back
from shoplens.llm.samples import bounded_sample

MAX_CHARS = 8_000_000
LONGEST, SHORTEST = 4, 1
UNKNOWN = "und"

# Words count by their letters: digits, other number signs, punctuation and case say little about a language.
_RUN = re.compile(r"[^\W\d_]+")  # of letters and number signs such as ² or ½
_BATCH_TEXTS = 1000


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    runs = _RUN.findall(text.lower())
    if "".join(runs).isalpha():
        return runs
    return [word for run in runs for word in (
        (run,) if run.isalpha() else "".join(sign if sign.isalpha() else " " for sign in run).split())]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams; a row has one number per language, in the languages' order."""

    languages: list[str]
    words: dict[str, int]
    word_rows: np.ndarray
    grams: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes, and their rows


def gram_hashes(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams of words with their borders marked, and the number of the word."""
    marked = "".join(f"<{word}>" for word in words)
    letters = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    many = max(0, len(letters) - size + 1)
    hashes = np.zeros(many, np.uint64)
    for at in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + letters[at:at + many]
    inside = word[:many] == word[size - 1:size - 1 + many]
    return hashes[inside], word[:many][inside]


def _log_frequencies(table: np.ndarray) -> np.ndarray:
    """Log frequencies by column with a tenth added to each count, less their mean over the languages."""
    logs = np.log((table + 0.1) / (table + 0.1).sum(axis=0))
    return logs - logs.mean(axis=1, keepdims=True)


def fit(docs: DataFrame, max_chars: int = MAX_CHARS) -> LanguageModel:
    """Learn from the texts of rows with a ``lang``, at most ``max_chars`` characters of them.

    Larger tables are sampled by a hash of their ids, which bounds the model that every
    task holds.
    """
    words: dict[str, Counter] = {}
    for lang, text in bounded_sample(docs.where("lang is not null and text is not null"), ["lang", "text"], max_chars):
        words.setdefault(lang, Counter()).update(words_of(text))
    languages, grams = sorted(words), {}
    for size in range(SHORTEST, LONGEST + 1):
        found = []
        for lang in languages:
            hashes, word = gram_hashes(list(words[lang]), size)
            found.append((hashes, np.fromiter(words[lang].values(), float, len(words[lang]))[word]))
        keys = np.unique(np.concatenate([hashes for hashes, _ in found] or [np.zeros(0, np.uint64)]))
        grams[size] = keys, _log_frequencies(np.column_stack(
            [np.bincount(np.searchsorted(keys, hashes), times, len(keys)) for hashes, times in found] or [np.zeros(0)]))
    often = sorted({word for counts in words.values() for word, times in counts.items() if times > 1})
    table = np.array([[words[lang][word] for lang in languages] for word in often], float).reshape(len(often), len(languages))
    return LanguageModel(languages, {word: row for row, word in enumerate(often)}, _log_frequencies(table), grams)


def word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """How much each word speaks for each language: by itself, or by its longest known n-grams."""
    scores = np.zeros((len(words), len(model.languages)))
    row = np.fromiter((model.words.get(word, -1) for word in words), np.int64, len(words))
    scores[row >= 0] = model.word_rows[row[row >= 0]]
    left = np.flatnonzero(row < 0)
    for size in range(LONGEST, SHORTEST - 1, -1):
        keys, rows = model.grams[size]
        if not len(left) or not len(keys):
            continue
        hashes, word = gram_hashes([words[i] for i in left], size)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        at, word = at[known], word[known]
        many = np.bincount(word, minlength=len(left))
        for lang in range(len(model.languages)):
            scores[left, lang] = np.bincount(word, rows[at, lang], len(left)) / np.maximum(many, 1)
        left = left[many == 0]
    return scores


def _predict(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    code = defaultdict(count().__next__)
    rows = [list(map(code.__getitem__, words_of(text))) if text else [] for text in texts]
    if not code or not model.languages:
        return [(UNKNOWN, 0.0)] * len(texts)
    scores, ends = word_scores(model, list(code)), np.cumsum([len(row) for row in rows])
    sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(scores[np.fromiter(chain.from_iterable(rows), np.int64)], axis=0)])
    totals = sums[ends] - sums[np.concatenate([[0], ends[:-1]])]
    likely = np.exp(totals - totals.max(axis=1, keepdims=True))
    best = likely.argmax(axis=1)
    sure = likely[np.arange(len(texts)), best] / likely.sum(axis=1)
    return [(model.languages[i], float(p)) if row else (UNKNOWN, 0.0) for row, i, p in zip(rows, best, sure, strict=True)]


def identify(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language and its probability.

    ``und`` and 0 where the text is null or has no letter, or nothing was learned.  Equal
    languages go to the first by name; columns already called like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # bounded by max_chars
    schema = T.StructType([T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])

    @F.pandas_udf(schema)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        model, texts = LanguageModel(**shared.value), texts.tolist()
        out = [row for at in range(0, len(texts), _BATCH_TEXTS) for row in _predict(model, texts[at:at + _BATCH_TEXTS])]
        give_back()
        return pd.DataFrame(out, columns=[lang, score])

    inner = "_" + max(docs.columns, key=len)  # no column has a longer name
    found = docs.select(*(F.col(f"`{name}`") for name in docs.columns if name not in (lang, score)), predicted("text").alias(inner))
    return found.select("*", f"`{inner}`.`{lang}`", f"`{inner}`.`{score}`").drop(inner)
