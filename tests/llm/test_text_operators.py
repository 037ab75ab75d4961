"""Text operators against plain Python versions, on small invented rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import bpe, decontaminate, html_text, language, licenses, near_duplicates, neighbours, ngram_lm, packs, quality, recurrent, substrings
from shoplens.llm.queries import tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, null, empty, short and long ones."""
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice("ab cd efg hi jkl mn opq rs tuv wx yzé über".split()) + rng.choice(["", "x", "y", "z"]) for _ in range(n))
    base, passage = [make(rng.randint(30, 200)) for _ in range(12)], make(25)
    texts = [*base, base[0], base[0].upper(), base[1] + " one more", base[2] + "\n" + passage, passage + " " + base[3], None, "", " \n ", "word",
             "two words", "two  words", make(3000), "a b " * 40, "x"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, i, "s") for i, t in rows], "doc_id long, text string, score long, kept string")


def test_bpe_equals_the_tokenizer_and_decodes_exactly(spark):
    from tokenizers import Tokenizer

    texts = ["a  b   c\n\n d \n  e  ", None, "", " x", "   ", "foo  <|endoftext|>  bar's don't   x  y", "<|endoftext|>", "héé ½ x12 3 \t\t q", "a\n\n", "x" * 300 + " " * 50]
    tokenizer = Tokenizer.from_str(tokenizer_json())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.token_digests(frame, tokenizer_json()).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == sha(",".join(map(str, ids)))
        assert row["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_repeated_passages_equal_a_scan_in_order(rows, docs):
    seen, want = set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            if run in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(run)
        want[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    found = substrings.drop_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == want
    assert all(sum(s["end"] - s["first"] for s in r["removed"]) == r["n_removed"] for r in found)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_model_scores_equal_counting(rows, docs, order):
    held = lambda i: i % 5 == 1
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [None] for i, t in rows}
    seen = Counter(tuple(ws[at:at + n]) for i, ws in tokens.items() if not held(i) for n in range(1, order + 1) for at in range(len(ws) - n + 1))
    total, kinds = sum(c for gram, c in seen.items() if len(gram) == 1), sum(len(gram) == 1 for gram in seen)

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] + 0.5) / (total + 0.5 * (kinds + 1))
        rest = 3 * seen[gram[:-1]] + 2
        return (seen[gram] + rest * chance(gram[1:])) / (seen[gram[:-1]] + rest)

    for row in ngram_lm.score(docs, F.col("doc_id") % 5 == 1, order=order).collect():
        words = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(seen[w,] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10(chance((w,))) for w in words))
        assert row["score"] == pytest.approx(sum(math.log10(chance(tuple(words[max(0, at - order + 1):at + 1]))) for at in range(len(words))))


def test_model_without_training_texts_or_rows(docs):
    """Every token is unknown without training texts; an empty table gives no rows."""
    found = ngram_lm.score(docs, F.lit(True)).collect()
    assert {(r["n_known"], r["train_tokens"], r["score"]) for r in found} == {(0, 0, 0.0)}
    assert ngram_lm.score(docs.limit(0), F.lit(False)).collect() == []


def groups_by_all_pairs(rows):
    """Per document the size of its set of shingles and the smallest id that links reach."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(rows, docs):
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_all_pairs(rows)


def test_clusters_split_where_only_a_passage_is_shared(spark):
    """Sets of 100 invented shingles: all hold the same 60, and two pairs nearly all."""
    passage = list(range(60))
    rows = [(7, i, i, passage + [1000 * (i // 2 if i < 4 else i) + 100 + at for at in range(39)] + [-i - 1]) for i in range(40)]
    docs = spark.createDataFrame(rows, "cluster long, own long, doc_id long, shingles array<long>")
    found = near_duplicates.split_clusters(docs)
    assert found.columns == docs.columns
    assert {(r.doc_id, r.cluster) for r in found.collect()} == {(0, 0), (1, 0), (2, 2), (3, 2)}


def test_words_for_languages_are_runs_of_letters():
    assert language.words_of("Über 2½m² x²y d'Été_一 Ⅷa ٣") == ["über", "m", "x", "y", "d", "été", "一", "a"]


@pytest.mark.parametrize("length", [40, 100])
def test_near_duplicates_that_only_one_text_holds_together(spark, length):
    """Copies with two exchanged words are similar to the original alone, whose id is neither small nor large."""
    rng = random.Random(length)
    original, texts = [f"w{i}" for i in range(length)], []
    for i in range(81):
        words = list(original)
        for at in rng.sample(range(length), 0 if i == 40 else 2 if i % 4 else 1):
            words[at] = f"new{i}"
        texts.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_all_pairs(texts)


def test_near_duplicates_follow_a_long_chain_of_revisions(spark):
    """Each revision changes one further word, so neighbours are similar and the ends are not."""
    words, texts = [f"w{i}" for i in range(1500)], []
    for i, at in enumerate(random.Random(2).sample(range(1500), 300)):
        words[at] = f"new{i}"
        texts.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_near_duplicates_between_loose_rewrites(spark):
    """Light copies are similar to each other but not to the loose rewrites that have the smallest and largest ids."""
    rng, texts = random.Random(3), []
    for i in range(240):
        words = [f"w{k}" for k in range(400)]
        for at in rng.sample(range(80), 4 if 100 <= i < 140 else 20):
            words[5 * at] = f"new{i}"
        texts.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_all_pairs(texts)


def test_benchmark_passages_with_exchanged_words(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"
    changed = item.replace("lazy", "tired").replace("watch", "look").title()
    texts = ["nothing to see here at all, only words that nobody wrote in a test before", f"before. {item}! after", f"a {changed} b", None, "", "the quick brown fox"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "the"), (4, "")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["n_same"]) for r in decontaminate.find_passages(frame, items).collect()) == [(1, 1, 17), (2, 1, 15)]
    assert decontaminate.find_passages(frame, items.limit(0)).count() == 0


def test_benchmark_passages_in_part_or_with_a_missing_word(spark):
    long, short = [f"w{i}" for i in range(200)], [f"v{i}" for i in range(39)]
    texts = ["x y " + " ".join(long[60:150]) + " z", " ".join(short[:19] + short[20:]), " ".join(long[:9])]
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first"], r["end"], r["n_same"]) for r in found) == [(0, 1, 2, 92, 90), (1, 2, 0, 38, 38)]


def test_license_notices_in_other_words(spark):
    texts = ["x y z.\nLicensed under the Apache License, Version 2.0.\nmore", "released under the terms of MIT license", "Licensed under the Apache License of Version 2.0", None, "", "license"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["first"]) for r in found if r["doc_id"] != 1] == [(0, "Apache-2.0", 3), (2, "Apache-2.0", 0)]


def test_license_notices_tell_similar_licenses_apart(spark):
    program = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
               "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0": "CC-BY-NC-4.0", program.format("", 2): "GPL-2.0", program.format("", 3): "GPL-3.0",
        program.format("Lesser ", 2.1): "LGPL-2.1", program.format("Affero ", 3): "AGPL-3.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Licensed under CC0 1.0": "CC0-1.0",
        "made available under the terms of the Eclipse Public License 2.0. This program and the accompanying materials are made available under "
        "the terms of the Eclipse Public License 2.0": "EPL-2.0", "Released under the BSD License.": None,
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, name) for i, name in enumerate(texts.values()) if name}


def test_bsd_licenses_are_told_apart_by_their_clauses(spark):
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clauses = ["1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
               "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
               "documentation and/or other materials provided with the distribution.",
               "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
               "software without specific prior written permission."]
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    texts = [" ".join([opening, *clauses[:2], end]), " ".join([opening, *clauses, end]), opening]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause OR BSD-3-Clause")]


def test_nearest_vectors_find_the_true_ones(spark):
    points = np.random.default_rng(4).normal(size=(600, 8))
    points[7] = points[8]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8), (604, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    hits = 0
    found = neighbours.search(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    for q in range(0, 600, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert [rank for rank, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in mine} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150


def test_language_and_quality_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    found = language.identify(docs.where(held), language.fit(docs.where(~held))).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    scored = quality.score(docs.where(held), quality.fit(docs, labels.where(~held))).join(labels, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["quality"] == 1) for r in scored]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?"), (4, "\u00bd \u00b2")], "doc_id long, text string").withColumn("_found", F.lit(1))
    assert {r["lang_pred"] for r in language.identify(odd, language.fit(docs)).collect()} == {"und"}


def test_main_text_leaves_side_blocks_out(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    page = ('<body><nav><a>Home</a></nav><article><h1>Head &amp; line</h1><p>First  para<br>graph.<p>Second one.</article>'
            '<section class="comments"><p>Great post!</p></section><footer>c</footer></body>')
    frame = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    model = html_text.fit(pages)
    found = {r["page_id"]: r["text"] for r in html_text.main_text(frame, model).collect()}
    assert found == {1: "Head & line\n\nFirst para graph.\n\nSecond one.", 2: "", 3: ""}

    # The same articles without markup that names them, and with stray quotes in tags.
    marked = html_text.main_text(pages, model).select("page_id", F.col("text").alias("marked"))
    for container in ("div", "div class=content", "div id='post-7' title=it's", "section class=\"entry\" data-x=a\""):
        plain = F.regexp_replace(F.regexp_replace("html", r"(?i)<(article|main)\b[^>]*", f"<{container}"), r"(?i)</(article|main)>", f"</{container.split()[0]}>")
        found = html_text.main_text(pages.select("page_id", plain.alias("html")), model).join(marked, "page_id")
        assert found.where("text = marked").count() >= 0.98 * pages.count()


def test_broken_pages_take_linear_time():
    began = time.process_time()
    for part in ("<p ", "<! ", "<p a='", "<!-- ", "<script>"):
        html_text.blocks(part * 100_000)
    assert time.process_time() - began < 20


def test_recurrent_gradients_equal_differences():
    rng = np.random.default_rng(1)
    x, mask = recurrent.padded([rng.normal(size=(4, 3)), rng.normal(size=(2, 3))])
    y, weights = (rng.random(mask.shape) > 0.5).astype(float), recurrent.new_weights(3, 2)

    def loss(w):
        p = recurrent.probabilities(x, mask, w)
        return -(mask * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / mask.sum()

    for key, slope in recurrent.gradients(x, mask, y, weights).items():
        at = tuple(rng.integers(size) for size in slope.shape)
        more, less = ({**weights, key: weights[key].copy()} for _ in range(2))
        more[key][at] += 1e-5
        less[key][at] -= 1e-5
        assert slope[at] == pytest.approx((loss(more) - loss(less)) / 2e-5, abs=1e-6)


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    assert [substrings.drop_repeats(none).count(), near_duplicates.near_duplicates(none).count(), licenses.find_licenses(none).count(),
            ngram_lm.score(none, F.lit(False)).count(), bpe.token_digests(none, tokenizer_json()).count()] == [0] * 5


def test_pipeline_ends_with_exact_tokens(spark, data_dir):
    out = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert 100 < out.count() < 200 and out.where("not exact").isEmpty()


def test_more_text_makes_more_buckets(spark, docs, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert packs.bucket_count(docs, "text") == least
    monkeypatch.setattr(packs, "BUCKET_BYTES", 1000)
    size = docs.selectExpr("sum(octet_length(text))").first()[0]
    assert packs.bucket_count(docs, "text") == math.ceil(size / 1000) > least
    removed = lambda: sorted(tuple(r) for r in substrings.drop_repeats(docs.select("doc_id", "text")).select("doc_id", "n_removed").collect())
    many = removed()
    monkeypatch.undo()
    assert many == removed() and any(n for _, n in many)
