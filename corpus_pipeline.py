"""Turns raw documents into a clean, tokenised training corpus.

Each stage takes the session, the documents the previous one kept and the
folder of tables, and returns a DataFrame; ``run`` writes it as Parquet and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import bpe, decontaminate, language, neardup, passages
from emberline.session import kept
from emberline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: empty ones and noise."""
    found = language.identify(docs, language.fit(docs), declared="lang", host="source")
    return found.filter("accepted").select(*docs.columns)


def near_duplicates_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return neardup.one_of_each(docs)


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has too, and drops documents of which nothing is left."""
    found = passages.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return (found.filter("n_removed = 0 or n_removed < n_words").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return decontaminate.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts; ``text`` is what the ids decode to."""
    found = bpe.encode_and_decode(docs, bpe.rank_file())
    return found.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates_once),
    ("repeated_passages", passages_once),
    ("benchmark", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"corpus-{name}")
    return docs
