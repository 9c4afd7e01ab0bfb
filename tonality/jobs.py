"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``<name>.parquet`` each) and returns a DataFrame.  Jobs that
have side effects (keyed table, quarantine, store writes) write under the
session's work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.operators import bus_reports as BR
from tonality.operators import influence as INF
from tonality.operators import ingest as I
from tonality.operators import labels as L
from tonality.operators import languages as LANG
from tonality.operators import learning as LR
from tonality.operators import lexicon_checks as LC
from tonality.operators import parse as P
from tonality.operators import reports as R
from tonality.operators import scoring as S
from tonality.operators import similarity as SIM
from tonality.operators import store as ST
from tonality.operators import trends as T
from tonality.plans import analyzer as A
from tonality.plans import backfill as BF
from tonality.plans import collector as C
from tonality.operators.latest import MESSAGE_ORDER, latest_per_key
from tonality.plans.keyed_table import KeyedTable
from tonality.plans.repair import repair_quarantine
from tonality.session import ensure_checkpoint_dir, new_work_dir, read_written
from tonality.sources import bus as B
from tonality.sources.lexicon import Lexicons, require_lists, lexicon_load as _lexicon_load
from tonality.sources.tables import read_table, with_min_partitions

# ---------------------------------------------------------------- inputs


def bus_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bus table, spread over more tasks when it has too few splits."""
    return with_min_partitions(read_table(spark, tables_dir, "bus_messages"))


def lexicons(spark: SparkSession, tables_dir: str) -> Lexicons:
    """The positive, negative and stop lists; fails when a list has no line."""
    return Lexicons.from_lines(read_table(spark, tables_dir, "lexicon_lines"))


def _parsed(spark, tables_dir, detail=False, topics=B.DEFAULT_TOPICS) -> DataFrame:
    return P.parse_messages(B.topic_source(bus_records(spark, tables_dir), topics), detail=detail)


def _scored(spark, tables_dir, detail=False) -> DataFrame:
    lex = lexicons(spark, tables_dir)
    return S.score(P.accepted(_parsed(spark, tables_dir, detail)), lex)


def keyed_rows(spark: SparkSession, tables_dir: str, detail=False, columns=None) -> DataFrame:
    """One row per accepted id: the scored result of its latest message,
    plus (with ``detail``) the parsed fields of that message.

    ``columns`` limits the carried columns to those a report needs, so the
    latest-row aggregation shuffles only them.
    """
    ensure_checkpoint_dir(spark)
    scored = _scored(spark, tables_dir, detail)
    # The raw payload is not needed downstream; leaving it out keeps the
    # shuffle of the latest-row aggregation to the scored columns.
    keep = [c for c in scored.columns if c not in RAW_COLUMNS]
    if columns is not None:
        wanted = set(columns) | {"id", *MESSAGE_ORDER} | set(P._detail_columns(detail))
        keep = [c for c in keep if c in wanted]
    return latest_per_key(scored.select(*keep), "id")


RAW_COLUMNS = ("value", "payload", "parsed", "lang", "notice")


# ------------------------------------------------------ bus and parsing


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus records of the analyzer topics with their coordinates, payload as bytes."""
    return B.topic_source(read_table(spark, tables_dir, "bus_messages"))


def message_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus record with its payload decoded as UTF-8 text; the key is dropped."""
    return B.message_value(read_table(spark, tables_dir, "bus_messages"))


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level id, lang and text of each analyzer-topic payload, with whether it parsed."""
    return P.json_extract(_parsed(spark, tables_dir))


def language_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages whose lang is exactly "en"."""
    return P.json_extract(P.language_filter(_parsed(spark, tables_dir)))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted messages: English, with a usable id and a text."""
    return P.accepted(_parsed(spark, tables_dir)).select("topic", "partition", "offset", "id", "text")


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside unparseable payloads in a quarantine table and return it."""
    out = new_work_dir(spark, "malformed")
    P.drop_malformed(_parsed(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every dropped message with its reason and return the table."""
    out = new_work_dir(spark, "rejected")
    P.rejected_payloads(_parsed(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected analyzer messages per day, topic and reason."""
    return P.rejection_summary(_parsed(spark, tables_dir))


# ------------------------------------------------------------- scoring


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word lists as exact entries; fails when a list has no line."""
    lines = read_table(spark, tables_dir, "lexicon_lines")
    require_lists(lines)
    return _lexicon_load(lines)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted texts reduced to lowercase ASCII letters and whitespace."""
    return S.normalize_text(P.accepted(_parsed(spark, tables_dir)))


def remove_stop_words(spark: SparkSession, tables_dir: str, stop_patterns: tuple[str, ...] = ()) -> DataFrame:
    """Normalized texts with stop-list words, and words that a pattern matches
    as a whole, deleted in place."""
    lex = replace(lexicons(spark, tables_dir), stop_patterns=tuple(stop_patterns))
    return S.remove_stop_words(S.score(P.accepted(_parsed(spark, tables_dir)), lex))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords split on single spaces, with the token count."""
    return S.tokenize(_scored(spark, tables_dir))


def positive_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-list hits and their share of the tokens per message."""
    return S.positive_score(_scored(spark, tables_dir))


def negative_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-list hits and their share of the tokens per message."""
    return S.negative_score(_scored(spark, tables_dir))


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both scores and the label per message."""
    return S.sentiment_label(_scored(spark, tables_dir))


def _join_input(spark, tables_dir) -> DataFrame:
    # Both join sides read one checkpointed copy of the scored rows, so the
    # bus is parsed and scored once, not once per side.
    ensure_checkpoint_dir(spark)
    cols = ["id", "text", "keywords", "positive_score", "negative_score"]
    return _scored(spark, tables_dir).select(*cols).checkpoint()


def score_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch join of one-sided score rows on the whole post."""
    return S.score_join(_join_input(spark, tables_dir))


def score_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined score pairs as five plain fields."""
    return S.score_flatten(S.score_join(_join_input(spark, tables_dir)))


# ------------------------------------------------------------ analyzer


def sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch analyzer: score the bus, quarantine rejects, upsert the keyed
    table; returns every scored message (k rows for k deliveries)."""
    lex = lexicons(spark, tables_dir)  # fails here when a list is missing
    work = new_work_dir(spark, "sentiment_job")
    table = KeyedTable(spark, f"{work}/table")
    A.write_batch(
        bus_records(spark, tables_dir),
        0,
        table,
        quarantine_path=f"{work}/quarantine",
        print_results=False,
        lex=lex,
    )
    return table.read_batches().select(*S.RESULT_COLUMNS)


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scored messages as a keyed table and read the visible rows."""
    lex = lexicons(spark, tables_dir)
    table = KeyedTable(spark, f"{new_work_dir(spark, 'keyed')}/table")
    A.write_batch(bus_records(spark, tables_dir), 0, table, print_results=False, lex=lex)
    table.compact()
    return table.read_latest()


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the analyzer's quarantine again, add the posts found to its keyed
    table and return them."""
    lex = lexicons(spark, tables_dir)
    work = new_work_dir(spark, "repair")
    table = KeyedTable(spark, f"{work}/table")
    A.write_batch(bus_records(spark, tables_dir), 0, table, f"{work}/quarantine", print_results=False, lex=lex)
    schema = "topic string, partition int, offset bigint, timestamp timestamp, reason string, payload string, batch_id int"
    quarantined = read_written(spark, f"{work}/quarantine", schema)
    return repair_quarantine(quarantined, lex, table, 1, f"{work}/second")


def result_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten results that come first by id, text and keywords."""
    return A.result_preview(_scored(spark, tables_dir))


def sink_fanout(
    spark: SparkSession, tables_dir: str, print_results: bool = True, persist: bool = False
) -> DataFrame:
    """What each enabled sink receives (defaults: print on, persist off).
    With neither flag set it fails before reading anything."""
    A.check_sinks(print_results, persist)
    return A.sink_rows(_scored(spark, tables_dir), print_results, persist)


# ----------------------------------------------------------- collector


def _feed(spark, tables_dir) -> DataFrame:
    return with_min_partitions(read_table(spark, tables_dir, "feed_lines"))


def terms_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked-terms table."""
    return read_table(spark, tables_dir, "track_terms")


def tracked_terms(spark: SparkSession, tables_dir: str):
    """Tracked terms as word sets (inlined when short, else a table)."""
    return I.load_terms(terms_table(spark, tables_dir))


def _statuses(spark, tables_dir) -> DataFrame:
    # Filtered first, so that only statuses are compared with each other.
    return I.status_filter(I.parse_feed(_feed(spark, tables_dir))).dropDuplicates(list(I.LINE_KEY))


def feed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines, once per (file_name, line_no), unchanged."""
    return I.feed_source(_feed(spark, tables_dir))


def status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are statuses (integer id, string text), unchanged."""
    return _statuses(spark, tables_dir).select("file_name", "line_no", "value")


def keyword_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses whose text holds every word of some tracked term, with the term ids."""
    terms = tracked_terms(spark, tables_dir)
    # Only matching lines are compared with each other.
    return I.keyword_track(I.status_filter(I.parse_feed(_feed(spark, tables_dir))), terms).dropDuplicates(list(I.LINE_KEY))


def term_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching lines and distinct ids per tracked term, zeros included."""
    terms = tracked_terms(spark, tables_dir)
    return I.term_match_counts(_statuses(spark, tables_dir), terms_table(spark, tables_dir), terms)


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector run: publish passing lines to an offline bus folder and
    return the published rows."""
    terms = tracked_terms(spark, tables_dir)
    folder = new_work_dir(spark, "bus")
    C.run_ingest(_feed(spark, tables_dir), terms, folder=folder, preview_path=new_work_dir(spark, "preview"))
    return (
        read_written(spark, folder, C.PUBLISHED)
        .select("topic", F.decode(F.col("value"), "UTF-8").alias("value"), "file_name", "line_no")
    )


def raw_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish passing lines to the offline bus folder and return the records."""
    terms = tracked_terms(spark, tables_dir)
    folder = new_work_dir(spark, "bus")
    C.raw_publish(I.passing_lines(_feed(spark, tables_dir), terms), folder=folder)
    return read_written(spark, folder, C.PUBLISHED).select("topic", "key", "value", "file_name", "line_no")


def feed_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview lines of the passing statuses, written to a text log folder
    and returned."""
    terms = tracked_terms(spark, tables_dir)
    out = new_work_dir(spark, "preview")
    I.feed_preview(I.passing_lines(_feed(spark, tables_dir), terms)).write.parquet(out)
    return spark.read.parquet(out)


# --------------------------------------------------------------- store


def _cells(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "result_cells")


def store_read_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result store decoded to one row per post from the newest cells."""
    return ST.store_read_latest(_cells(spark, tables_dir))


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compacted cell set as the new store version and return it."""
    out = new_work_dir(spark, "store")
    ST.store_compaction(_cells(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def cell_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed results as store cells, written to the store folder in one bulk
    write, and returned as written."""
    out = new_work_dir(spark, "cells")
    ST.cell_export(keyed_rows(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def result_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keyed results into the store: new cell versions are written
    next to the untouched stored cells, and the merged view is returned."""
    results = keyed_rows(spark, tables_dir).checkpoint()
    cells = _cells(spark, tables_dir)
    out = new_work_dir(spark, "store-merge")
    (
        ST.cell_export(results)
        .withColumn("ts", F.current_timestamp())
        .write.parquet(out)
    )
    return ST.result_store_merge(ST.store_read_latest(cells), results)


def rescore_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts whose result changes under the current lists; the new cell versions are written."""
    lex = lexicons(spark, tables_dir)
    changed = ST.rescore_backfill(ST.store_read_latest(_cells(spark, tables_dir)), lex)
    out = new_work_dir(spark, "rescored")
    changed.write.parquet(out)
    written = spark.read.parquet(out)
    ST.rescore_cells(written).withColumn("ts", F.current_timestamp()).write.parquet(out + "-cells")
    return written


def delete_notice_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove posts named by deletion notices (any topic) from the keyed table."""
    lex = lexicons(spark, tables_dir)
    records = bus_records(spark, tables_dir)
    table = KeyedTable(spark, f"{new_work_dir(spark, 'keyed')}/table")
    A.write_batch(records, 0, table, print_results=False, lex=lex)
    notices = P.parse_messages(records, detail={"deleted_id"}).where(F.col("deleted_id").isNotNull())
    table.delete_ids(notices.select("deleted_id"), 0)
    return table.read_latest()


def missed_posts_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored posts that the store misses or holds in part or outdated; their
    cells are written as new versions."""
    missed = BF.missed_posts(delete_notice_apply(spark, tables_dir), ST.store_read_latest(_cells(spark, tables_dir)))
    out = new_work_dir(spark, "missed")
    missed.write.parquet(out)
    written = spark.read.parquet(out)
    BF.backfill_cells(written).write.parquet(out + "-cells")
    return written.drop("last_write")


def notice_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, deletion notices and how many named posts were stored."""
    notices = P.parse_messages(bus_records(spark, tables_dir), detail={"deleted_id"}).where(
        F.col("deleted_id").isNotNull()
    )
    keyed = keyed_rows(spark, tables_dir, columns=[])
    return BR.notice_effect(notices, keyed.select("id"))


# ------------------------------------------------------------- reports


def _accepted_detail(spark, tables_dir, detail=True) -> DataFrame:
    return P.accepted(_parsed(spark, tables_dir, detail=detail))


def _all_parsed_detail(spark, tables_dir, detail=True) -> DataFrame:
    return P.parse_messages(bus_records(spark, tables_dir), detail=detail)


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative posts per UTC hour of posting."""
    return R.sentiment_by_hour(keyed_rows(spark, tables_dir, {"created_at"}, ["sentiment"]))


def sentiment_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored messages and distinct posts per bus topic and label."""
    return R.sentiment_by_topic(_scored(spark, tables_dir))


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, labels and positive share per author."""
    return R.author_sentiment(keyed_rows(spark, tables_dir, {"screen_name"}, ["sentiment"]))


def author_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and labels per author and day of posting."""
    return R.author_sentiment_daily(keyed_rows(spark, tables_dir, {"screen_name", "created_at"}, ["sentiment"]))


def term_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and labels per tracked term, zeros included."""
    terms = tracked_terms(spark, tables_dir)
    keyed = keyed_rows(spark, tables_dir, columns=["text", "sentiment"])
    return R.term_sentiment(keyed, terms_table(spark, tables_dir), terms)


def sentiment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily positive share per tracked term and its change from the day before."""
    terms = tracked_terms(spark, tables_dir)
    return R.sentiment_drift(keyed_rows(spark, tables_dir, {"created_at"}, ["text", "sentiment"]), terms)


def lexicon_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and posts per list entry that was hit."""
    lex = lexicons(spark, tables_dir)
    return R.lexicon_word_hits(keyed_rows(spark, tables_dir, columns=["tokens"]), lex)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of posts the word lists do not touch at all."""
    return R.lexicon_coverage(keyed_rows(spark, tables_dir, columns=["positive_hits", "negative_hits"]))


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent non-empty tokens."""
    return R.top_keywords(keyed_rows(spark, tables_dir, columns=["tokens"]))


def heavy_keywords_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1 percent of all tokens."""
    return R.heavy_keywords(keyed_rows(spark, tables_dir, columns=["tokens"]))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and labels per lowercased hashtag."""
    return R.hashtag_sentiment(keyed_rows(spark, tables_dir, {"hashtags"}, ["sentiment"]))


def mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, labels and distinct authors per mentioned account."""
    return R.mention_sentiment(keyed_rows(spark, tables_dir, {"mentions", "user_id"}, ["sentiment"]))


def repost_amplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposts and their labels per reposted original, with its own label."""
    return R.repost_amplification(keyed_rows(spark, tables_dir, {"retweeted_id"}, ["sentiment"]))


def latest_status_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted version of each post with author, post time and delivery count."""
    return BR.latest_status_per_id(_accepted_detail(spark, tables_dir, {"screen_name", "created_at"}))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's influence in the graph of mentions."""
    fields = {"screen_name", "mentions"}
    posts = _accepted_detail(spark, tables_dir, fields).select("id", *MESSAGE_ORDER, *fields)
    return INF.author_influence(latest_per_key(posts, "id"))


def trending_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the keywords that rose most against the week before."""
    return T.trending_keywords(keyed_rows(spark, tables_dir, {"created_at"}, ["tokens", "sentiment"]))


def term_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked term, words found far more often with it than elsewhere."""
    stop = read_table(spark, tables_dir, "lexicon_lines").where("list_name = 'stop'").select(F.col("entry").alias("word"))
    terms = terms_table(spark, tables_dir)
    return T.term_suggestions(_statuses(spark, tables_dir), terms, I.load_terms(terms), stop)


def language_identify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's language as its text suggests, learned from tagged posts."""
    parsed = _all_parsed_detail(spark, tables_dir, {"string_text"})
    posts = parsed.where("id IS NOT NULL AND string_text IS NOT NULL")
    posts = posts.select("id", *MESSAGE_ORDER, "lang", F.col("string_text").alias("text"))
    return LANG.language_identify(latest_per_key(posts, "id"))


def id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids accepted with more than one distinct text."""
    return BR.id_conflicts(P.accepted(_parsed(spark, tables_dir)))


def delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads the bus delivered more than once, how often and where."""
    return BR.delivery_duplicates(read_table(spark, tables_dir, "bus_messages"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses that reached the bus more than ten minutes after posting."""
    return BR.late_arrivals(_all_parsed_detail(spark, tables_dir, {"created_at"}))


def hourly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, timed statuses and late arrivals per topic and hour of arrival."""
    return BR.hourly_arrivals(_all_parsed_detail(spark, tables_dir, {"created_at"}))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag per topic."""
    return BR.arrival_lag_quantiles(_all_parsed_detail(spark, tables_dir, {"created_at"}))


def notice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream notices per UTC day and kind."""
    return BR.notice_counts(P.parse_messages(bus_records(spark, tables_dir)))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses per raw language tag and topic."""
    return BR.language_mix(P.parse_messages(bus_records(spark, tables_dir)))


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, count, gaps and out-of-order timestamps per bus partition."""
    return BR.partition_offsets(read_table(spark, tables_dir, "bus_messages"))


def author_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known profile per author from every status on the bus."""
    fields = {"user_id", "screen_name", "user_name", "followers_count"}
    return BR.author_profiles(_all_parsed_detail(spark, tables_dir, fields))


def distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors of English posts per UTC day."""
    return BR.distinct_authors_approx(_accepted_detail(spark, tables_dir, {"user_id"}))


# --------------------------------------------------------- annotations


def _annotations(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "post_labels")


def label_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consensus human label per annotated post."""
    return L.label_consolidation(_annotations(spark, tables_dir))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement and Cohen's kappa per pair of annotators."""
    return L.annotator_agreement(_annotations(spark, tables_dir))


def lexicon_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon label against human consensus, as confusion counts."""
    keyed = keyed_rows(spark, tables_dir, columns=["sentiment"])
    return L.lexicon_vs_labels(keyed, L.label_consolidation(_annotations(spark, tables_dir)))


# ------------------------------------------------------------- lexicon


def lexicon_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every list line, whether it can ever match and why not."""
    return LC.lexicon_audit(read_table(spark, tables_dir, "lexicon_lines"))


def lexicon_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that sit in more than one list."""
    return LC.lexicon_overlap(read_table(spark, tables_dir, "lexicon_lines"))


# ------------------------------------------------------------ learning


def sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned three-class label for every scored post."""
    keyed = keyed_rows(spark, tables_dir).checkpoint()
    consensus = L.label_consolidation(_annotations(spark, tables_dir))
    return LR.sentiment_classifier(keyed, consensus)


def word_polarity_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity weights per word from consensus labels, with proposals."""
    lex = lexicons(spark, tables_dir)
    keyed = keyed_rows(spark, tables_dir).checkpoint()
    consensus = L.label_consolidation(_annotations(spark, tables_dir))
    return LR.word_polarity(keyed, consensus, lex)


def lexicon_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity spread from the word lists over word co-occurrence."""
    lex = lexicons(spark, tables_dir)
    return LR.lexicon_expansion(keyed_rows(spark, tables_dir).checkpoint(), lex)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of near-identical English posts."""
    return SIM.near_duplicates(keyed_rows(spark, tables_dir).checkpoint())
