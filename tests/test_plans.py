"""Plan shape of the analyzer: one JSON parse, no Python, no shuffle."""

from pyspark.sql import functions as F

from tonality.operators import parse as P
from tonality.operators.scoring import score
from tonality.sources.bus import topic_source
from tonality.sources.lexicon import Lexicons
from tonality.sources.tables import read_table

LEX = Lexicons.of(["good"], ["bad"], ["the", "is"])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _analyzer(spark, sf_dir):
    records = read_table(spark, sf_dir, "bus_messages")
    scored = score(P.accepted(P.parse_messages(topic_source(records))), LEX)
    return scored.where(F.col("sentiment") == "negative").select("id", "sentiment", "positive_score")


def test_one_parse_no_python_no_shuffle(spark, sf_dir):
    plan = _plan(_analyzer(spark, sf_dir))
    assert plan.count("from_json(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns_and_pushes_topic_filter(spark, sf_dir):
    plan = _plan(_analyzer(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [In(topic" in scan
    assert "key" not in scan.split("ReadSchema:")[1]
    assert "timestamp_type" not in scan


def test_cleanup_runs_once_under_a_label_filter(spark, sf_dir):
    plan = _plan(_analyzer(spark, sf_dir))
    assert plan.count("regexp_replace(") == 1
