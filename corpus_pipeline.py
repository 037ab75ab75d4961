"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns what the next one reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontaminate, language, near_duplicates, substrings
from shoplens.llm.queries import table, tokenizer_json
from shoplens.llm.storage import shared_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_SURE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is known with a probability of a half at least, and fill in missing ones."""
    found = language.identify(docs.select(*COLUMNS), language.fit(docs), lang="_lang", score="_sure")
    kept = found.where((F.col("_lang") != language.UNKNOWN) & (F.col("_sure") >= LEAST_SURE))
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that stand earlier in the corpus; other texts keep their line breaks."""
    found = substrings.drop_repeats(docs.select(*COLUMNS))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    leaks = decontaminate.find_passages(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    tokenizer = tokenizer_json()
    coded = bpe.decode(bpe.encode(docs.select(*COLUMNS), tokenizer), tokenizer, text="decoded")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes Parquet that the next one reads."""
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
