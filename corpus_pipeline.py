"""A training corpus from raw documents, in five stages.

Low-quality texts are dropped, one of each group of near-duplicates is kept,
documents that hold benchmark texts are dropped, the sources are mixed to
their target weights, and the result is dealt into even shards.  Each stage
is written as Parquet and read again by the next, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonality.llm import mixing, quality, sharding, simhash, templates
from tonality.session import new_work_dir
from tonality.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels finds good."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    model = quality.fit(docs, labels)
    return quality.keep_good(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return templates.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return mixing.mix(docs)


def deal_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus: every row's text with its shard and place."""
    return sharding.assign_shards(docs, keep=("source", "lang", "text"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark", keep_unseen),
    ("mixture", mix_sources),
    ("shards", deal_out),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
