"""Ready-to-run text jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontaminate, html_text, language, licenses, near_duplicates, neighbours, ngram_lm, phrases, quality, resemblance, substrings


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return bpe.token_digests(table(spark, folder, "documents"), tokenizer_json())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take out passages of 20 words or more that stand earlier in the corpus."""
    return substrings.repeat_digests(table(spark, folder, "documents"))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an n-gram model of four fifths of them."""
    return ngram_lm.score(table(spark, folder, "documents"), fold(5) == 1)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model of three quarters of them."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model of the labels of three quarters of them."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    model = quality.fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the benchmark; clean documents have no row."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    found = html_text.main_text(pages, html_text.fit(pages)).drop("html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with their places."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 per cent of their five-word shingles; one of each group is kept."""
    return resemblance.resembling(table(spark, folder, "documents"))
