"""From raw documents to training shards, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns the documents it lets
through, with the columns of ``documents``; the last one adds each document's
shard.  ``run`` stores every stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import decontamination, languages, mixing, near_duplicates, sharding
from wattgrid.session import materialize
from wattgrid.sources.tables import read_table

SHARDS = 40
# Least share of a text in its main language; texts that mix two evenly stay.
MIN_LANGUAGE_SHARE = 0.25


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a learned language; what has no letters, no main language or another language goes."""
    model = languages.learn(docs.select("text", "lang"))
    # Columns of the documents may have the names of those that are added.
    own = docs.toDF(*[f"own_{c}" for c in docs.columns])
    found = languages.with_languages(own, model, text="own_text")
    kept = found.where(F.col("known") & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return kept.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their size and shard."""
    return sharding.shard_by_tree(docs, SHARDS)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("assign shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
