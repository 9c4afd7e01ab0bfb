"""Session helpers: the shared work folder and small file-system calls.

Jobs that write intermediate tables, checkpoints or quarantine output put
them under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only a local-mode session without that setting
gets a fresh temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        root = None
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tonality-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    current = sc.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root (not created yet)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist.  A file
    system that cannot be read is an error, not an empty folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a folder that a job wrote, or none if it had none to write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a
    one-name glob in its folder (the file source lists folders or globs)."""
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path
