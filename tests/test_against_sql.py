"""Each job on Spark against its check SQL on DuckDB, at sf0.01."""

import pytest

from tonality import jobs
from tonality.operators import sql

from compare import assert_same

CASES = {
    "json_extract": sql.JSON_EXTRACT,
    "language_filter": sql.LANGUAGE_FILTER,
    "required_fields": sql.REQUIRED_FIELDS,
    "message_value": sql.MESSAGE_VALUE,
    "topic_source": sql.TOPIC_SOURCE,
    "drop_malformed": sql.DROP_MALFORMED,
    "rejected_payloads": sql.REJECTED_PAYLOADS,
    "normalize_text": sql.NORMALIZE_TEXT,
    "remove_stop_words": sql.REMOVE_STOP_WORDS,
    "tokenize": sql.TOKENIZE,
    "positive_score": sql.POSITIVE_SCORE,
    "negative_score": sql.NEGATIVE_SCORE,
    "sentiment_label": sql.SENTIMENT_LABEL,
    "sentiment_job": sql.SENTIMENT_JOB,
    "result_preview": sql.RESULT_PREVIEW,
    "score_join": sql.SCORE_JOIN,
    "score_flatten": sql.SCORE_FLATTEN,
    "sink_fanout": sql.SINK_FANOUT,
    "keyed_upsert": sql.KEYED_UPSERT,
    "sentiment_by_topic": sql.SENTIMENT_BY_TOPIC,
    "top_keywords": sql.TOP_KEYWORDS,
    "lexicon_word_hits": sql.LEXICON_WORD_HITS,
    "id_conflicts": sql.ID_CONFLICTS,
    "language_mix": sql.LANGUAGE_MIX,
    "notice_counts": sql.NOTICE_COUNTS,
    "partition_offsets": sql.PARTITION_OFFSETS,
    "lexicon_load": sql.LEXICON_LOAD,
    "lexicon_overlap": sql.LEXICON_OVERLAP,
    "lexicon_audit": sql.LEXICON_AUDIT,
    "label_consolidation": sql.LABEL_CONSOLIDATION,
    "annotator_agreement": sql.ANNOTATOR_AGREEMENT,
    "lexicon_vs_labels": sql.LEXICON_VS_LABELS,
    "store_compaction": sql.STORE_COMPACTION,
    "sentiment_by_hour": sql.SENTIMENT_BY_HOUR,
    "author_sentiment": sql.AUTHOR_SENTIMENT,
    "hashtag_sentiment": sql.HASHTAG_SENTIMENT,
    "mention_sentiment": sql.MENTION_SENTIMENT,
    "repost_amplification": sql.REPOST_AMPLIFICATION,
    "latest_status_per_id": sql.LATEST_STATUS_PER_ID,
    "late_arrivals": sql.LATE_ARRIVALS,
    "author_profiles": sql.AUTHOR_PROFILES,
    "delete_notice_apply": sql.DELETE_NOTICE_APPLY,
    "delivery_duplicates": sql.DELIVERY_DUPLICATES,
    "store_read_latest": sql.STORE_READ_LATEST,
    "feed_source": sql.FEED_SOURCE,
    "status_filter": sql.STATUS_FILTER,
    "keyword_track": sql.KEYWORD_TRACK,
    "term_match_counts": sql.TERM_MATCH_COUNTS,
    "ingest_job": sql.INGEST_JOB,
    "raw_publish": sql.RAW_PUBLISH,
    "trending_keywords": sql.TRENDING_KEYWORDS,
    "term_suggestions": sql.TERM_SUGGESTIONS,
    "missed_posts_backfill": sql.MISSED_POSTS_BACKFILL,
    "feed_preview": sql.FEED_PREVIEW,
    "term_sentiment": sql.TERM_SENTIMENT,
    "sentiment_drift": sql.SENTIMENT_DRIFT,
    "cell_export": sql.CELL_EXPORT,
    "rejection_summary": sql.REJECTION_SUMMARY,
    "lexicon_coverage": sql.LEXICON_COVERAGE,
    "rescore_backfill": sql.RESCORE_BACKFILL,
    "result_store_merge": sql.RESULT_STORE_MERGE,
    "notice_effect": sql.NOTICE_EFFECT,
    "author_sentiment_daily": sql.AUTHOR_SENTIMENT_DAILY,
    "hourly_arrivals": sql.HOURLY_ARRIVALS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same(df, duck, CASES[name])
