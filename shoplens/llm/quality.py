"""Quality scores from compression with dictionaries of good and of bad text.

Text compresses better with a dictionary built from text of its own kind.  The
difference between its two compressed sizes, over their sum, is calibrated to the
probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.samples import bounded_sample

MAX_TEXTS, MAX_CHARS = 3000, 8_000_000  # for each label
DICTIONARY_BYTES = 400 << 10
PIECE_BYTES = 500  # compressed alone, so that the dictionary matters more than the text's own repeats
PIECES_A_TEXT = 6  # that enter a dictionary, from all parts of the text
LEVEL = 3


@dataclass
class QualityModel:
    """A dictionary for each label (empty where there was too little text), and a logistic curve."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    samples = []
    for pieces in map(_pieces, texts):
        places = np.linspace(0, len(pieces) - 1, min(len(pieces), PIECES_A_TEXT)).round().astype(int)
        samples += [pieces[at] for at in places.tolist()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples for a dictionary of their common parts
        return b" ".join(samples)[:DICTIONARY_BYTES]


class _Sizes:
    """Compressed sizes of texts with a model's two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.by_label = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            if data:
                dictionary.precompute_compress(level=LEVEL)
            self.by_label.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary if data else None, write_content_size=False, write_dict_id=False))

    def difference(self, text: str) -> float:
        """From -1 (bad) to 1 (good)."""
        good, bad = (sum(len(one.compress(piece)) for piece in _pieces(text)) for one in self.by_label)
        return (bad - good) / max(1, bad + good)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a weak pull towards 0 that keeps separable labels finite."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    pull = np.array([1e-4, 1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - pull * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        weights += step
        if abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS, max_chars: int = MAX_CHARS) -> QualityModel:
    """Learn from at most ``max_texts`` texts and ``max_chars`` characters of either label.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1.  A third of each sample is kept
    for the calibration, where each label counts by its share of all labelled documents.
    """
    texts = {}
    for label in (1, 0):
        keys = labels.where(F.col("quality") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
        rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(keys), "doc_id", "left_semi")
        texts[label] = [text for text, in bounded_sample(rows, ["text"], max_chars, max_texts)]
    build, check = ({label: [t for i, t in enumerate(texts[label]) if (i % 3 == 0) == rest] for label in texts} for rest in (False, True))
    good, bad = _dictionary(build[1]), _dictionary(build[0])
    counts = {row["quality"]: row["count"] for row in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    if not check[0] or not check[1]:
        return QualityModel(good, bad, 0.0, 0.0 if len(counts) != 1 else (3.0 if 1 in counts else -3.0))
    sizes = _Sizes(good, bad)
    x = np.array([sizes.difference(text) for label in (0, 1) for text in check[label]])
    y = np.repeat([0.0, 1.0], [len(check[0]), len(check[1])])
    slope, offset = _logistic(x, y)
    return QualityModel(good, bad, slope, offset + np.log(counts[1] / counts[0]) - np.log(len(check[1]) / len(check[0])))


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the probability that each text is good; a null or empty text gets that of no evidence.

    A column that is already called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # two dictionaries of a fixed size

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        model = QualityModel(**shared.value)
        sizes = _Sizes(model.good, model.bad)
        x = np.array([sizes.difference(text or "") for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30))))

    return docs.withColumn(name, scored("text"))
