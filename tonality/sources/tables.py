"""Reading the input tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder.
Readers select only the columns they use, so Parquet reads only those, and
filters written on the returned frame reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


#: A scan with so many splits is never dealt out anew, however large the cluster.
ENOUGH_SPLITS = 32


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def with_min_partitions(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Spread a scan that yields too few splits over more tasks.

    Large inputs already arrive as many file splits and pass through
    untouched; only a small input held in very few row groups is
    redistributed, so that text work does not run in a single task.
    """
    spark = df.sparkSession
    try:
        want = minimum or min(ENOUGH_SPLITS, spark.sparkContext.defaultParallelism)
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return df
    if have >= want:
        return df
    return df.repartition(want)
