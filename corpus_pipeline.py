"""From raw documents to a training mix.

Each stage takes what the one before it kept. Its result is written as Parquet and
read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm.decontamination import drop_leaked
from basketflow.llm.mixing import mix_sources
from basketflow.llm.quality import keep_quality
from basketflow.llm.repeats import drop_repeats
from basketflow.llm.simhash import drop_near_duplicates
from basketflow.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are probably not worth training on."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages that another document has already."""
    return drop_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return drop_leaked(docs, read_table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, applied to the documents in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
