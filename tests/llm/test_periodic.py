"""Periodic stretches against a search of every period at every place.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import Row

from shoplens.llm.periodic import periodic_runs


def runs_by_hand(words, repeats, shortest):
    """(start, length, period) of all runs, period by period; equal stretches keep the smallest."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(repeats * period, shortest):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def some_words(random_, most):
    words = []
    while len(words) < most:
        kind = random_.random()
        if kind < 0.4:
            words += [random_.choice("ab")] * random_.randint(1, 25)
        elif kind < 0.8:
            words += ([random_.choice("abc") for _ in range(random_.randint(1, 9))] * 9)[:random_.randint(1, 60)]
        else:
            words += [random_.choice("abcdefgh") for _ in range(random_.randint(1, 20))]
    return words[:most]


@pytest.mark.parametrize("repeats,shortest", [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_a_full_search(spark, repeats, shortest):
    random_ = random.Random(repeats)
    texts = {i: some_words(random_, random_.randint(0, 150)) for i in range(300)}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string").repartition(3)
    found = {row["doc_id"]: row for row in periodic_runs(docs, repeats=repeats, shortest=shortest).collect()}
    for i, words in texts.items():
        wanted = runs_by_hand(words, repeats, shortest)
        assert [tuple(run) for run in found[i]["runs"]] == wanted
        gone = {at for start, length, period in wanted for at in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_odd_texts(spark):
    long = "x " * 30_000 + "y z " * 5
    rows = [Row(runs="old", id=1, text=None), Row(runs="old", id=2, text=""), Row(runs="old", id=3, text=" \t\n"),
            Row(runs="old", id=4, text="a" * 100_000), Row(runs="old", id=5, text=long), Row(runs="old", id=5, text=long)]
    found = periodic_runs(spark.createDataFrame(rows, "runs string, id long, text string"))
    assert found.columns == ["id", "text", "runs", "collapsed"]
    shown = sorted((row["id"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in found.collect())
    repeated = (5, [(0, 30_000, 1), (30_000, 10, 2)], "x y z")
    assert shown == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a" * 100_000), repeated, repeated]


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
