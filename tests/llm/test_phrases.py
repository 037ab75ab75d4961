"""Phrases against plain counting of all n-grams.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm import phrases


def by_counting(rows, top, least, longest, covered):
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for count in range(1, longest + 1):
                times[lang].update(tuple(words[at:at + count]) for at in range(len(words) - count + 1))
    found = []
    for lang, counts in times.items():
        often = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            inside = lambda other: any(other[at:at + len(phrase)] == phrase for at in range(len(other) - len(phrase) + 1))
            if any(len(other) > len(phrase) and inside(other) and 100 * more >= covered * a for other, more in often.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random_ = random.Random(3)
    words = "the cat sat on a Mat new york city été ça ß don't 12 x-y NEW".split()
    gap = lambda: random_.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! ", "\r\n", ";"])
    text = lambda: "".join(random_.choice(words) + gap() for _ in range(random_.randint(0, 90)))
    rows = [(random_.choice(["en", "fr", None]), text()) for _ in range(150)]
    shared = "new york city never sleeps at night " * 3
    return [*rows, *[("en", shared)] * 40, ("en", None), ("fr", ""), (None, " \n.,"), ("de", "ha " * 500), ("de", "x" * 50_000)]


@pytest.mark.parametrize("top,least,longest,covered", [(2000, 10, 3, 50), (7, 3, 2, 50), (None, 4, 5, 80)])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, top, least, longest, covered):
    monkeypatch.setattr(phrases, "TRIGGER", 5)
    docs = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, rank int").repartition(3)
    found = phrases.collocations(docs, top, least, longest, covered)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, top, least, longest, covered)


def test_products_of_large_counts_are_exact(spark):
    count = 3_000_000_017
    row = spark.range(1).select(phrases._score(*(spark_long(count + more) for more in (0, 1, 2)))).first()
    assert row[0] == 1_000_000 * count * count // ((count + 1) * (count + 2))


def spark_long(value):
    from pyspark.sql import functions as F

    return F.lit(value).cast("long")


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
