"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
table that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm import mixing, nearest, quality, sharding, simhash, templates
from tonality.llm.language_model import score_texts
from tonality.llm.line_index import LineIndex
from tonality.llm.token_counts import add_token_counts
from tonality.llm.tokenizing import read_file
from tonality.session import new_work_dir
from tonality.sources.tables import read_table


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken to mix its source to its target."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    return mixing.copies_to_take(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 even shards."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shards=16)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, with the text they hold."""
    return templates.find_leaks(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score.  The documents whose id has remainder 1
    are held out: their labels are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "n_chars"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    model = quality.fit(docs, labels.where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    counted = add_token_counts(docs, read_file(tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten with the largest inner products."""
    vectors = nearest.whole_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of the others.  Documents
    whose id has remainder 1 are held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return score_texts(docs.withColumn("held_out", held_out))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before and after those that others repeat are
    dropped, with the digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    index = LineIndex(spark, new_work_dir(spark, "lines"))
    index.insert(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
