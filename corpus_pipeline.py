"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept.  ``run`` applies them in order; every result is stored in the shared
scratch folder and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.decontamination import without_benchmark_items
from tillwright.llm.language_id import UNKNOWN, fit_language_field, with_language
from tillwright.llm.mixing import mix_documents
from tillwright.llm.near_dedup import without_near_duplicates
from tillwright.llm.repeated_spans import without_repeated_spans
from tillwright.sources.warehouse import Stages


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in the language where it is missing."""
    found = with_language(docs, fit_language_field(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return without_repeated_spans(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights; ``copies`` says how often each is taken."""
    return mix_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    stages = Stages(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stages.save("corpus", stage(spark, docs, data_dir))
    return docs
