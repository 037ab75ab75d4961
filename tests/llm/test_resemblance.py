"""Groups of similar documents against a comparison of all pairs.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from shoplens.llm import resemblance
from shoplens.llm.resemblance import estimate, registers, resembling


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[at:at + 5]) for at in range(len(words) - 4)} or ({tuple(words)} if words else set())


def by_all_pairs(texts, similar=85):
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            same = len(sets[i] & sets[j])
            if same and 100 * same >= similar * (len(sets[i]) + len(sets[j]) - same):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def changed(random_, words, share):
    return [f"n{random_.random()}" if random_.random() < share else word for word in words]


@pytest.fixture(scope="module")
def texts():
    random_ = random.Random(11)
    make = lambda count: [f"w{random_.randint(0, 5000)}" for _ in range(count)]
    texts = []
    for size in (6, 11, 12, 20, 60, 300, 1500):  # families of light and of loose copies
        base = make(size)
        texts += [changed(random_, base, share) for share in (0, 0.004, 0.01, 0.015, 0.03) for _ in range(12)]
    chain = make(400)
    for step in range(40):  # neighbours are similar, the ends are not
        chain = [*chain]
        chain[step * 9] = f"c{step}"
        texts.append(chain)
    texts += [make(random_.randint(1, 80)) for _ in range(60)]
    texts = [" ".join(words) for words in texts]
    texts += [texts[0].upper(), texts[100], texts[100], None, "", " \n", "word", "Word", "two words", "x " * 5000, "x " * 9]
    random_.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, text, 0, True) for i, text in texts.items()], "doc_id long, text string, lead int, kept boolean")
    found = {row["doc_id"]: tuple(row)[1:] for row in resembling(docs.repartition(3)).collect()}
    assert found == by_all_pairs(texts)


def test_small_blocks_find_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(resemblance, "BLOCK", 3000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row["doc_id"]: tuple(row)[1:] for row in resembling(docs).collect()} == by_all_pairs(texts)


@pytest.mark.parametrize("same", [0, 500, 900, 1000])
def test_estimates_are_close(same):
    random_ = np.random.default_rng(same)
    draw = lambda count: random_.integers(0, 1 << 64, count, np.uint64)
    shared = draw(same)
    sets = [np.concatenate([shared, draw(1000 - same)]) for _ in range(2)]
    one, other = registers(np.concatenate(sets), np.array([1000, 1000]))
    assert abs(estimate(one, other) - same / (2000 - same)) < 0.15


def test_no_rows(spark):
    assert resembling(spark.createDataFrame([], "doc_id long, text string")).count() == 0
