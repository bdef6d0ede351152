"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  Every stage
but the last returns the columns it was given, without the documents it rejects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl.llm import decontamination, language_profiles, packing, quality_ranking, simhash
from trawl.llm.queries import read, tokenizer_file
from trawl.llm.texts import remainder
from trawl.session import scratch_path

MIN_LANGUAGE_SCORE = 0.2  # below, a text shares next to nothing with any known language


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that rank below the quality cut."""
    model = quality_ranking.fit_quality(docs, read(spark, base, "labels"), remainder(F.col("doc_id"), 5) != 0)
    return docs.where(quality_ranking.quality_score(docs["text"], model) >= quality_ranking.CUT_SCORE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters or in none of the languages learnt from the documents."""
    profiles = language_profiles.fit_languages(docs, remainder(F.col("doc_id"), 3) != 1)
    return docs.where(language_profiles.language(docs["text"], profiles)["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.where(F.size(decontamination.benchmark_hits(docs["text"], read(spark, base, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the packed pieces."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
