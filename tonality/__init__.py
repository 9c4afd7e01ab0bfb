"""Lexicon-based sentiment analysis of social posts on Spark.

The package turns raw message-bus records and landed feed lines into scored,
labelled posts, keeps a keyed result table per post, and reports on the
posts, the bus and the word lists.  Every step is a DataFrame transform built
from Spark expressions, so the same code serves a batch backfill and a
Structured Streaming job.

Layout:

* ``functions``  Column -> Column helpers (JSON fields, text cleanup, scoring,
  byte encodings).
* ``sources``    readers for the bus, feed files, word lists and result store.
* ``operators``  DataFrame -> DataFrame steps and reports.
* ``plans``      whole batch jobs (analyzer, collector) and the keyed table.
* ``streaming``  the same jobs as checkpointed streams.
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
