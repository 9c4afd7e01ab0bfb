"""Check SQL (DuckDB dialect) stating what several jobs return.

These are independent statements of the same rules, written set-wise over
the input tables registered as views under their names.  The test-suite runs
each job on Spark and the matching statement on DuckDB and compares the two
results row for row.  They are checks, not an execution path.

DuckDB's JSON functions resolve a repeated key to its first occurrence, so
the statements read top-level keys through ``json_each`` and keep the last
occurrence, which is the rule the jobs follow.
"""

# Accepted-message pipeline for the two analyzer topics: raw payloads, parse,
# last occurrence of each top-level key, typed fields, and scoring.
ANALYZER_TOPICS = "('stream.posts', 'stream.posts.replay')"

_PARSE_CTES = """
raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS payload
  FROM bus_messages WHERE {where}
),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS parsed
  FROM raw
),
kv AS (
  SELECT o.topic, o."partition", o."offset", e.key, e.type, e.value AS jv,
         row_number() OVER (PARTITION BY o.topic, o."partition", o."offset", e.key
                            ORDER BY e.id DESC) AS rn
  FROM obj o, json_each(CASE WHEN o.parsed THEN o.payload ELSE '{{}}' END) e
  WHERE o.parsed
),
fields AS (
  SELECT topic, "partition", "offset",
    max(CASE WHEN key = 'id' AND type IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(jv::VARCHAR AS BIGINT) END) AS id,
    max(CASE WHEN key = 'lang' AND type = 'VARCHAR' THEN jv ->> '$' END) AS lang,
    max(CASE WHEN key = 'text' AND type = 'VARCHAR' THEN jv ->> '$'
             WHEN key = 'text' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN jv::VARCHAR END) AS text,
    bool_or(key IN ('delete', 'limit', 'scrub_geo', 'warning')) AS has_notice
  FROM kv WHERE rn = 1 GROUP BY topic, "partition", "offset"
),
parsed AS (
  SELECT o.topic, o."partition", o."offset", o."timestamp", o.value, o.payload, o.parsed,
         f.id, f.lang, f.text, coalesce(f.has_notice, false) AS has_notice
  FROM obj o LEFT JOIN fields f USING (topic, "partition", "offset")
),{detail}
accepted AS (
  SELECT * FROM {source}
  WHERE parsed AND lang = 'en' AND id IS NOT NULL AND text IS NOT NULL AND {accepted_where}
)"""

# Parsed detail of the winning message: post time, author, entities, repost
# target and deletion target, each only when of the stated JSON type.
_DETAIL_CTES = """
objects AS (
  SELECT topic, "partition", "offset",
    max(CASE WHEN key = 'created_at' AND type = 'VARCHAR' THEN jv ->> '$' END) AS created_raw,
    max(CASE WHEN key = 'user' AND type = 'OBJECT' THEN jv END) AS user_j,
    max(CASE WHEN key = 'entities' AND type = 'OBJECT' THEN jv END) AS ent_j,
    max(CASE WHEN key = 'retweeted_status' AND type = 'OBJECT' THEN jv END) AS rt_j,
    max(CASE WHEN key = 'delete' AND type = 'OBJECT' THEN jv END) AS del_j
  FROM kv WHERE rn = 1 GROUP BY topic, "partition", "offset"
),
detail AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(created_raw, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}')
          AND strftime(try_strptime(created_raw, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = left(created_raw, 3)
         THEN try_strptime(created_raw, '%a %b %d %H:%M:%S +0000 %Y') END AS created_at,
    CASE WHEN json_type(user_j, '$.screen_name') = 'VARCHAR' THEN user_j ->> '$.screen_name' END AS screen_name,
    CASE WHEN json_type(user_j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(user_j ->> '$.id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(user_j, '$.name') = 'VARCHAR' THEN user_j ->> '$.name' END AS user_name,
    CASE WHEN json_type(user_j, '$.followers_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(user_j ->> '$.followers_count' AS BIGINT) END AS followers_count,
    list_transform(list_filter(coalesce(json_extract(ent_j, '$.hashtags[*].text'), []),
                               lambda x: json_type(x) = 'VARCHAR'), lambda x: x ->> '$') AS hashtags,
    list_transform(list_filter(coalesce(json_extract(ent_j, '$.user_mentions[*].screen_name'), []),
                               lambda x: json_type(x) = 'VARCHAR'), lambda x: x ->> '$') AS mentions,
    CASE WHEN json_type(rt_j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rt_j ->> '$.id' AS BIGINT) END AS retweeted_id,
    CASE WHEN json_type(del_j, '$.status.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(del_j ->> '$.status.id' AS BIGINT) END AS deleted_id
  FROM parsed p LEFT JOIN objects USING (topic, "partition", "offset")
),"""

_SCORING_CTES = """
lex AS (
  SELECT
    coalesce(list(DISTINCT entry) FILTER (WHERE list_name = 'positive'), []) AS pos,
    coalesce(list(DISTINCT entry) FILTER (WHERE list_name = 'negative'), []) AS neg,
    coalesce(list(DISTINCT entry) FILTER (WHERE list_name = 'stop'
                                          AND regexp_full_match(entry, '[a-z]+')), []) AS stop
  FROM lexicon_lines
),
cleaned AS (
  SELECT a.*, lower(trim(regexp_replace(a.text, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g'),
                         ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS clean_text
  FROM accepted a
),
kw AS (
  SELECT c.*, array_to_string(
           list_transform(regexp_extract_all(c.clean_text, '[a-z]+|[^a-z]+'),
                          lambda p: CASE WHEN list_contains(lex.stop, p) THEN '' ELSE p END), '') AS keywords
  FROM cleaned c, lex
),
tok AS (
  SELECT k.*, CASE WHEN keywords = '' THEN ['']
                   WHEN rtrim(keywords, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(keywords, ' '), ' ') END AS tokens
  FROM kw k
),
scored AS (
  SELECT t.*, len(t.tokens)::INTEGER AS token_count,
         len(list_filter(t.tokens, lambda x: list_contains(lex.pos, x)))::INTEGER AS positive_hits,
         len(list_filter(t.tokens, lambda x: list_contains(lex.neg, x)))::INTEGER AS negative_hits
  FROM tok t, lex
),
result AS (
  SELECT s.*,
    (positive_hits::DOUBLE / nullif(token_count, 0))::FLOAT AS positive_score,
    (negative_hits::DOUBLE / nullif(token_count, 0))::FLOAT AS negative_score,
    CASE WHEN token_count > 0 AND positive_hits >= negative_hits THEN 'positive' ELSE 'negative' END AS sentiment
  FROM scored s
),
keyed AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC,
                                   "partition" DESC, "offset" DESC) AS win
    FROM result r) WHERE win = 1
)"""

_ANALYZER = "WITH " + _PARSE_CTES.format(
    where=f"topic IN {ANALYZER_TOPICS}", detail="", source="parsed", accepted_where="true"
)
_ANALYZER_SCORED = _ANALYZER + "," + _SCORING_CTES
_ALL_TOPICS = "WITH " + _PARSE_CTES.format(where="true", detail="", source="parsed", accepted_where="true")
_DETAIL_ANALYZER = "WITH " + _PARSE_CTES.format(
    where=f"topic IN {ANALYZER_TOPICS}", detail=_DETAIL_CTES, source="detail", accepted_where="true"
)
_DETAIL_ANALYZER_SCORED = _DETAIL_ANALYZER + "," + _SCORING_CTES
_DETAIL_ALL_TOPICS = "WITH " + _PARSE_CTES.format(
    where="true", detail=_DETAIL_CTES, source="detail", accepted_where=f"topic IN {ANALYZER_TOPICS}"
)
_DETAIL_ALL_TOPICS_SCORED = _DETAIL_ALL_TOPICS + "," + _SCORING_CTES

JSON_EXTRACT = _ANALYZER + """
SELECT topic, "partition", "offset", parsed, id, lang, text FROM parsed"""

LANGUAGE_FILTER = _ANALYZER + """
SELECT topic, "partition", "offset", parsed, id, lang, text FROM parsed
WHERE parsed AND lang = 'en'"""

REQUIRED_FIELDS = _ANALYZER + """
SELECT topic, "partition", "offset", id, text FROM accepted"""

MESSAGE_VALUE = """
SELECT topic, "partition", "offset", decode(value) AS payload FROM bus_messages"""

TOPIC_SOURCE = f"""
SELECT key, value, topic, "partition", "offset", "timestamp" FROM bus_messages
WHERE topic IN {ANALYZER_TOPICS}"""

DROP_MALFORMED = _ANALYZER + """
SELECT topic, "partition", "offset", payload FROM parsed WHERE NOT parsed"""

REJECTED_PAYLOADS = _ANALYZER + """
SELECT topic, "partition", "offset",
  CASE WHEN NOT parsed THEN 'not_json'
       WHEN has_notice THEN 'notice'
       WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
       WHEN id IS NULL THEN 'bad_id'
       ELSE 'bad_text' END AS reason,
  payload
FROM parsed
WHERE NOT coalesce(parsed AND lang = 'en' AND id IS NOT NULL AND text IS NOT NULL, false)"""

NORMALIZE_TEXT = _ANALYZER_SCORED + """
SELECT topic, "partition", "offset", id, text, clean_text FROM cleaned"""

REMOVE_STOP_WORDS = _ANALYZER_SCORED + """
SELECT topic, "partition", "offset", id, keywords FROM kw"""

TOKENIZE = _ANALYZER_SCORED + """
SELECT topic, "partition", "offset", id, tokens, token_count FROM scored"""

POSITIVE_SCORE = _ANALYZER_SCORED + """
SELECT topic, "partition", "offset", id, positive_hits, positive_score FROM result"""

NEGATIVE_SCORE = _ANALYZER_SCORED + """
SELECT topic, "partition", "offset", id, negative_hits, negative_score FROM result"""

SENTIMENT_LABEL = _ANALYZER_SCORED + """
SELECT topic, "partition", "offset", id, positive_score, negative_score, sentiment FROM result"""

SENTIMENT_JOB = _ANALYZER_SCORED + """
SELECT id, text, keywords, positive_score, negative_score, sentiment FROM result"""

RESULT_PREVIEW = _ANALYZER_SCORED + """
SELECT id, text, keywords, positive_score, negative_score, sentiment FROM result
ORDER BY id, text, keywords LIMIT 10"""

SCORE_JOIN = _ANALYZER_SCORED + """
SELECT l.id, l.text, l.keywords, l.positive_score, r.negative_score
FROM result l JOIN result r ON l.id = r.id AND l.text = r.text AND l.keywords = r.keywords"""

SCORE_FLATTEN = SCORE_JOIN

SINK_FANOUT = _ANALYZER_SCORED + """
SELECT 'console' AS sink, id, text, keywords, positive_score, negative_score, sentiment
FROM result"""

KEYED_UPSERT = _ANALYZER_SCORED + """
SELECT id, text, keywords, positive_score, negative_score, sentiment, topic, "partition", "offset"
FROM keyed"""

SENTIMENT_BY_TOPIC = _ANALYZER_SCORED + """
SELECT topic, sentiment, count(*) AS messages, count(DISTINCT id) AS distinct_ids
FROM result GROUP BY topic, sentiment"""

TOP_KEYWORDS = _ANALYZER_SCORED + """,
toks AS (SELECT id, unnest(tokens) AS token FROM keyed),
counts AS (SELECT token, count(*) AS occurrences, count(DISTINCT id) AS posts
           FROM toks WHERE token <> '' GROUP BY token)
SELECT (row_number() OVER (ORDER BY occurrences DESC, token::BLOB ASC))::INTEGER AS rank,
       token, occurrences, posts
FROM counts ORDER BY occurrences DESC, token::BLOB ASC LIMIT 100"""

LEXICON_WORD_HITS = _ANALYZER_SCORED + """,
toks AS (SELECT id, unnest(tokens) AS token FROM keyed),
entries AS (SELECT DISTINCT list_name, entry FROM lexicon_lines
            WHERE list_name IN ('positive', 'negative'))
SELECT e.list_name, e.entry, count(*) AS hits, count(DISTINCT t.id) AS posts
FROM toks t JOIN entries e ON t.token = e.entry
GROUP BY e.list_name, e.entry"""

ID_CONFLICTS = _ANALYZER + """
SELECT id, count(DISTINCT text) AS text_count, count(*) AS message_count,
       arg_max(text, ("timestamp", topic, "partition", "offset")) AS latest_text
FROM accepted GROUP BY id HAVING count(DISTINCT text) >= 2"""

LANGUAGE_MIX = _ALL_TOPICS + """
SELECT topic, lang, count(*) AS messages, count(DISTINCT id) AS distinct_ids
FROM parsed WHERE parsed AND id IS NOT NULL GROUP BY topic, lang"""

NOTICE_COUNTS = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS payload
  FROM bus_messages
),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS parsed FROM raw
),
kinds AS (
  SELECT DISTINCT o.topic, o."partition", o."offset", o."timestamp", o.value, k.key AS kind
  FROM obj o, json_each(CASE WHEN o.parsed THEN o.payload ELSE '{}' END) k
  WHERE o.parsed AND k.key IN ('delete', 'limit', 'scrub_geo', 'warning')
),
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, kind,
       count(*) AS notices, count(DISTINCT value) AS distinct_payloads
FROM kinds GROUP BY ALL"""

PARTITION_OFFSETS = """
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts
  FROM bus_messages
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE "timestamp" < prev_ts) AS out_of_order
FROM m GROUP BY topic, "partition" """

LEXICON_LOAD = """
SELECT list_name, entry, min(line_no)::INTEGER AS first_line
FROM lexicon_lines GROUP BY list_name, entry"""

LEXICON_OVERLAP = """
SELECT entry, bool_or(list_name = 'positive') AS in_positive,
       bool_or(list_name = 'negative') AS in_negative, bool_or(list_name = 'stop') AS in_stop
FROM lexicon_lines GROUP BY entry
HAVING bool_or(list_name = 'positive')::INT + bool_or(list_name = 'negative')::INT
       + bool_or(list_name = 'stop')::INT >= 2"""

LEXICON_AUDIT = """
WITH stop AS (SELECT DISTINCT entry FROM lexicon_lines WHERE list_name = 'stop'),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY list_name, entry ORDER BY line_no, line_id) AS rn
  FROM lexicon_lines l
)
SELECT line_id, list_name, line_no, r.entry,
  CASE WHEN starts_with(r.entry, ';') THEN 'comment'
       WHEN r.entry = '' THEN 'empty'
       WHEN rn > 1 THEN 'duplicate'
       WHEN NOT regexp_full_match(r.entry, '[a-z]+') THEN 'unmatchable'
       WHEN list_name IN ('positive', 'negative') AND r.entry IN (SELECT entry FROM stop) THEN 'hidden'
       ELSE 'ok' END AS status
FROM ranked r"""

_COUNTED_LABELS = """
norm AS (
  SELECT status_id, annotator, label_id, labeled_at,
         lower(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS label
  FROM post_labels WHERE label IS NOT NULL
),
counted AS (
  SELECT status_id, annotator, arg_max(label, (labeled_at, label_id)) AS label
  FROM norm GROUP BY status_id, annotator
)"""

LABEL_CONSOLIDATION = "WITH " + _COUNTED_LABELS + """,
votes AS (
  SELECT p.status_id,
    count(c.label)::INTEGER AS annotators,
    count(*) FILTER (WHERE c.label = 'positive')::INTEGER AS votes_positive,
    count(*) FILTER (WHERE c.label = 'negative')::INTEGER AS votes_negative,
    count(*) FILTER (WHERE c.label = 'neutral')::INTEGER AS votes_neutral
  FROM (SELECT DISTINCT status_id FROM post_labels) p
  LEFT JOIN counted c USING (status_id)
  GROUP BY p.status_id
)
SELECT *, CASE
  WHEN greatest(votes_positive, votes_negative, votes_neutral) = 0 THEN NULL
  WHEN (votes_positive = greatest(votes_positive, votes_negative, votes_neutral))::INT
     + (votes_negative = greatest(votes_positive, votes_negative, votes_neutral))::INT
     + (votes_neutral = greatest(votes_positive, votes_negative, votes_neutral))::INT > 1 THEN NULL
  WHEN votes_positive = greatest(votes_positive, votes_negative, votes_neutral) THEN 'positive'
  WHEN votes_negative = greatest(votes_positive, votes_negative, votes_neutral) THEN 'negative'
  ELSE 'neutral' END AS consensus
FROM votes"""

ANNOTATOR_AGREEMENT = "WITH " + _COUNTED_LABELS + """,
pairs AS (
  SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, a.label AS la, b.label AS lb
  FROM counted a JOIN counted b ON a.status_id = b.status_id AND a.annotator < b.annotator
),
agg AS (
  SELECT annotator_a, annotator_b, count(*) AS shared, count(*) FILTER (WHERE la = lb) AS agreed,
    (count(*) FILTER (WHERE la = 'positive') * count(*) FILTER (WHERE lb = 'positive')
     + count(*) FILTER (WHERE la = 'negative') * count(*) FILTER (WHERE lb = 'negative')
     + count(*) FILTER (WHERE la = 'neutral') * count(*) FILTER (WHERE lb = 'neutral'))::DOUBLE
     / (count(*)::DOUBLE * count(*)::DOUBLE) AS pe
  FROM pairs GROUP BY annotator_a, annotator_b
)
SELECT annotator_a, annotator_b, shared, agreed, agreed::DOUBLE / shared AS agreement,
       CASE WHEN pe <> 1 THEN (agreed::DOUBLE / shared - pe) / (1 - pe) END AS kappa
FROM agg"""

LEXICON_VS_LABELS = _ANALYZER_SCORED + "," + _COUNTED_LABELS + """,
votes AS (
  SELECT status_id,
    count(*) FILTER (WHERE label = 'positive') AS vp,
    count(*) FILTER (WHERE label = 'negative') AS vn,
    count(*) FILTER (WHERE label = 'neutral') AS vu
  FROM counted GROUP BY status_id
),
consensus AS (
  SELECT status_id, CASE
    WHEN greatest(vp, vn, vu) = 0 THEN NULL
    WHEN (vp = greatest(vp, vn, vu))::INT + (vn = greatest(vp, vn, vu))::INT
       + (vu = greatest(vp, vn, vu))::INT > 1 THEN NULL
    WHEN vp = greatest(vp, vn, vu) THEN 'positive'
    WHEN vn = greatest(vp, vn, vu) THEN 'negative'
    ELSE 'neutral' END AS consensus
  FROM votes
)
SELECT c.consensus, k.sentiment, count(*) AS posts
FROM keyed k JOIN consensus c ON k.id = c.status_id
WHERE c.consensus IS NOT NULL
GROUP BY c.consensus, k.sentiment"""

STORE_COMPACTION = """
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
  FROM result_cells WHERE family = 'tweet'
) WHERE rn = 1"""


SENTIMENT_BY_HOUR = _DETAIL_ANALYZER_SCORED + """
SELECT date_trunc('hour', created_at) AS hour,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) AS total
FROM keyed WHERE created_at IS NOT NULL GROUP BY ALL"""

AUTHOR_SENTIMENT = _DETAIL_ANALYZER_SCORED + """
SELECT screen_name, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       (count(*) FILTER (WHERE sentiment = 'positive'))::DOUBLE / count(*) AS positive_share
FROM keyed GROUP BY screen_name"""

HASHTAG_SENTIMENT = _DETAIL_ANALYZER_SCORED + """,
tags AS (SELECT DISTINCT id, sentiment, lower(unnest(hashtags)) AS tag FROM keyed)
SELECT tag, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM tags GROUP BY tag"""

MENTION_SENTIMENT = _DETAIL_ANALYZER_SCORED + """,
names AS (SELECT DISTINCT id, sentiment, user_id, lower(unnest(mentions)) AS mentioned FROM keyed)
SELECT mentioned, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(DISTINCT user_id) AS authors
FROM names GROUP BY mentioned"""

REPOST_AMPLIFICATION = _DETAIL_ANALYZER_SCORED + """,
reposts AS (
  SELECT retweeted_id AS original_id, count(DISTINCT id) AS reposts,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative
  FROM keyed WHERE retweeted_id IS NOT NULL GROUP BY retweeted_id
)
SELECT r.original_id, r.reposts, r.positive, r.negative, k.sentiment AS original_sentiment
FROM reposts r LEFT JOIN keyed k ON k.id = r.original_id"""

LATEST_STATUS_PER_ID = _DETAIL_ANALYZER + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC,
                               "partition" DESC, "offset" DESC) AS win,
         count(*) OVER (PARTITION BY id) AS deliveries
  FROM accepted
)
SELECT id, text, screen_name, created_at, topic, "partition", "offset", "timestamp", deliveries
FROM ranked WHERE win = 1"""

LATE_ARRIVALS = _DETAIL_ALL_TOPICS + """
SELECT topic, "partition", "offset", id, created_at, "timestamp",
       (epoch_us("timestamp") - epoch_us(created_at))::DOUBLE / 1e6 AS lag_seconds
FROM detail
WHERE parsed AND id IS NOT NULL AND created_at IS NOT NULL
  AND (epoch_us("timestamp") - epoch_us(created_at))::DOUBLE / 1e6 > 600"""

AUTHOR_PROFILES = _DETAIL_ALL_TOPICS + """
SELECT user_id,
       arg_max(screen_name, ("timestamp", topic, "partition", "offset")) AS screen_name,
       arg_max(user_name, ("timestamp", topic, "partition", "offset")) AS name,
       arg_max(followers_count, ("timestamp", topic, "partition", "offset")) AS followers_count,
       count(DISTINCT id) AS posts, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM detail WHERE parsed AND id IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id"""

DELETE_NOTICE_APPLY = _DETAIL_ALL_TOPICS_SCORED + """
SELECT id, text, keywords, positive_score, negative_score, sentiment, topic, "partition", "offset"
FROM keyed
WHERE id NOT IN (SELECT deleted_id FROM detail WHERE parsed AND deleted_id IS NOT NULL)"""

DELIVERY_DUPLICATES = """
WITH g AS (
  SELECT value, count(*) AS deliveries, list_sort(list(DISTINCT topic)) AS topics,
         min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
  FROM bus_messages GROUP BY value HAVING count(*) >= 2
),
p AS (
  SELECT g.*, decode(value) AS payload,
         coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END, false) AS parsed
  FROM g
),
k AS (
  SELECT p.value, e.type, e.value AS jv,
         row_number() OVER (PARTITION BY p.value ORDER BY e.id DESC) AS rn
  FROM p, json_each(CASE WHEN p.parsed THEN p.payload ELSE '{}' END) e
  WHERE p.parsed AND e.key = 'id'
)
SELECT p.payload,
       (SELECT TRY_CAST(k.jv::VARCHAR AS BIGINT) FROM k
        WHERE k.value = p.value AND k.rn = 1 AND k.type IN ('BIGINT', 'UBIGINT')) AS id,
       p.deliveries, p.topics, p.first_timestamp, p.last_timestamp
FROM p"""

_STORE_CTES = """
tweet AS (
  SELECT * FROM result_cells
  WHERE family = 'tweet'
    AND qualifier IN ('tweet_text', 'tweet_keywords', 'positive_score', 'negative_score', 'sentiment')
),
win AS (
  SELECT row_key, qualifier, arg_max(value, (ts, value)) AS value FROM tweet GROUP BY row_key, qualifier
),
cellrows AS (
  SELECT row_key,
    max(value) FILTER (WHERE qualifier = 'tweet_text') AS t,
    max(value) FILTER (WHERE qualifier = 'tweet_keywords') AS k,
    max(value) FILTER (WHERE qualifier = 'positive_score') AS ps,
    max(value) FILTER (WHERE qualifier = 'negative_score') AS ns,
    max(value) FILTER (WHERE qualifier = 'sentiment') AS s
  FROM win GROUP BY row_key
),
lastwrite AS (SELECT row_key, max(ts) AS last_write FROM tweet GROUP BY row_key),
stored AS (
  SELECT r.row_key,
    CASE WHEN octet_length(r.row_key) = 8 THEN ('x' || hex(r.row_key))::BIT::BIGINT END AS id,
    decode(r.t) AS text, decode(r.k) AS keywords,
    CASE WHEN octet_length(r.ps) = 4 THEN ('x' || hex(r.ps))::BIT::FLOAT END AS positive_score,
    CASE WHEN octet_length(r.ns) = 4 THEN ('x' || hex(r.ns))::BIT::FLOAT END AS negative_score,
    decode(r.s) AS sentiment, l.last_write
  FROM cellrows r JOIN lastwrite l USING (row_key)
)"""

STORE_READ_LATEST = "WITH " + _STORE_CTES + """
SELECT row_key, id, text, keywords, positive_score, negative_score, sentiment, last_write FROM stored"""

RESCORE_BACKFILL = "WITH " + _STORE_CTES + """,
accepted AS (
  SELECT row_key, id, text, keywords AS old_keywords, positive_score AS old_pos,
         negative_score AS old_neg, sentiment AS old_sentiment,
         NULL::TIMESTAMP AS "timestamp", NULL::VARCHAR AS topic, NULL::INTEGER AS "partition",
         NULL::BIGINT AS "offset"
  FROM stored WHERE text IS NOT NULL
),""" + _SCORING_CTES + """
SELECT row_key, id, old_sentiment, sentiment AS new_sentiment, keywords AS new_keywords,
       positive_score AS new_positive_score, negative_score AS new_negative_score
FROM result
WHERE NOT (
  coalesce(old_keywords = keywords, false)
  AND coalesce((isnan(old_pos) AND positive_score IS NULL)
               OR (old_pos IS NOT NULL AND positive_score IS NOT NULL AND old_pos = positive_score), false)
  AND coalesce((isnan(old_neg) AND negative_score IS NULL)
               OR (old_neg IS NOT NULL AND negative_score IS NOT NULL AND old_neg = negative_score), false)
  AND coalesce(old_sentiment = sentiment, false))"""


# Collector: distinct feed lines, statuses (integer id, string text), and
# tracked-term matches on Unicode letter-and-digit words.
_WORDS = "'[\\p{L}\\p{Nd}]+'"

_FEED = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, received_at, value FROM feed_lines),
fobj AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false) AS parsed
  FROM lines
),
fkv AS (
  SELECT l.file_name, l.line_no, e.key, e.type, e.value AS jv,
         row_number() OVER (PARTITION BY l.file_name, l.line_no, e.key ORDER BY e.id DESC) AS rn
  FROM fobj l, json_each(CASE WHEN l.parsed THEN l.value ELSE '{{}}' END) e
  WHERE l.parsed AND e.key IN ('id', 'text', 'user')
),
ffields AS (
  SELECT file_name, line_no,
    max(CASE WHEN key = 'id' AND type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(jv::VARCHAR AS BIGINT) END) AS id,
    max(CASE WHEN key = 'text' AND type = 'VARCHAR' THEN jv ->> '$' END) AS text,
    max(CASE WHEN key = 'user' AND type = 'OBJECT' AND json_type(jv, '$.screen_name') = 'VARCHAR'
             THEN jv ->> '$.screen_name' END) AS screen_name
  FROM fkv WHERE rn = 1 GROUP BY file_name, line_no
),
statuses AS (
  SELECT l.file_name, l.line_no, l.value, f.id, f.text, f.screen_name
  FROM fobj l JOIN ffields f USING (file_name, line_no)
  WHERE f.id IS NOT NULL AND f.text IS NOT NULL
),
terms AS (
  SELECT term_id, term, list_distinct(regexp_extract_all(lower(term), {_WORDS})) AS tw FROM track_terms
),
matches AS (
  SELECT s.file_name, s.line_no, s.id, t.term_id
  FROM statuses s, terms t
  WHERE len(t.tw) > 0 AND list_has_all(regexp_extract_all(lower(s.text), {_WORDS}), t.tw)
),
passing AS (
  SELECT * FROM statuses s
  WHERE EXISTS (SELECT 1 FROM matches m WHERE m.file_name = s.file_name AND m.line_no = s.line_no)
)"""

FEED_SOURCE = _FEED + """
SELECT value, file_name, line_no, received_at FROM lines"""

STATUS_FILTER = _FEED + """
SELECT file_name, line_no, value FROM statuses"""

KEYWORD_TRACK = _FEED + """
SELECT s.file_name, s.line_no, s.value, list_sort(list(DISTINCT m.term_id)) AS matched_terms
FROM statuses s JOIN matches m USING (file_name, line_no)
GROUP BY s.file_name, s.line_no, s.value"""

TERM_MATCH_COUNTS = _FEED + """
SELECT t.term_id, t.term, count(m.line_no) AS lines, count(DISTINCT m.id) AS distinct_ids
FROM terms t LEFT JOIN matches m USING (term_id)
GROUP BY t.term_id, t.term"""

INGEST_JOB = _FEED + """
SELECT 'stream.posts' AS topic, value, file_name, line_no FROM passing"""

INGEST_STREAM = INGEST_JOB

RAW_PUBLISH = _FEED + """
SELECT 'stream.posts' AS topic, NULL::BLOB AS key, encode(value) AS value, file_name, line_no FROM passing"""

FEED_PREVIEW = _FEED + """
SELECT file_name, line_no, coalesce(screen_name, 'null') || ': ' || text AS preview FROM passing"""

_TERMS = f"""
terms AS (
  SELECT term_id, term, list_distinct(regexp_extract_all(lower(term), {_WORDS})) AS tw FROM track_terms
)"""

TERM_SENTIMENT = _ANALYZER_SCORED + "," + _TERMS + f""",
m AS (
  SELECT t.term_id, k.sentiment FROM keyed k, terms t
  WHERE len(t.tw) > 0 AND list_has_all(regexp_extract_all(lower(k.text), {_WORDS}), t.tw)
)
SELECT t.term_id, t.term, count(m.sentiment) AS posts,
       count(*) FILTER (WHERE m.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE m.sentiment = 'negative') AS negative
FROM terms t LEFT JOIN m USING (term_id) GROUP BY t.term_id, t.term"""

SENTIMENT_DRIFT = _DETAIL_ANALYZER_SCORED + "," + _TERMS + f""",
m AS (
  SELECT t.term_id, CAST(k.created_at AS DATE) AS day, k.sentiment FROM keyed k, terms t
  WHERE k.created_at IS NOT NULL AND len(t.tw) > 0
    AND list_has_all(regexp_extract_all(lower(k.text), {_WORDS}), t.tw)
),
daily AS (
  SELECT term_id, day, count(*) AS posts,
         (count(*) FILTER (WHERE sentiment = 'positive'))::DOUBLE / count(*) AS positive_share
  FROM m GROUP BY term_id, day
)
SELECT term_id, day, posts, positive_share,
       CASE WHEN lag(day) OVER w = day - 1 THEN positive_share - lag(positive_share) OVER w END AS change
FROM daily WINDOW w AS (PARTITION BY term_id ORDER BY day)"""

TERM_COUNTS_STREAM = _ANALYZER_SCORED + "," + _TERMS + f""",
m AS (
  SELECT t.term_id, r.sentiment FROM result r, terms t
  WHERE len(t.tw) > 0 AND list_has_all(regexp_extract_all(lower(r.text), {_WORDS}), t.tw)
)
SELECT t.term_id, count(m.sentiment) AS messages,
       count(*) FILTER (WHERE m.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE m.sentiment = 'negative') AS negative
FROM terms t LEFT JOIN m USING (term_id) GROUP BY t.term_id"""

STREAM_DEDUP = _ANALYZER + """
SELECT id, text,
       arg_min(topic, ("timestamp", topic, "partition", "offset")) AS topic,
       arg_min("partition", ("timestamp", topic, "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", topic, "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp"
FROM accepted GROUP BY id, text"""

CELL_EXPORT = _ANALYZER_SCORED + """,
cells AS (
  SELECT unhex(lpad(hex(id), 16, '0')) AS row_key, 'tweet' AS family, q.qualifier,
    CASE q.qualifier
      WHEN 'tweet_text' THEN encode(text)
      WHEN 'tweet_keywords' THEN encode(keywords)
      WHEN 'sentiment' THEN encode(sentiment)
      WHEN 'positive_score' THEN unhex(lpad(hex(coalesce(positive_score, 'NaN'::FLOAT)::BIT::INTEGER), 8, '0'))
      ELSE unhex(lpad(hex(coalesce(negative_score, 'NaN'::FLOAT)::BIT::INTEGER), 8, '0')) END AS value
  FROM keyed, (VALUES ('tweet_text'), ('tweet_keywords'), ('positive_score'), ('negative_score'), ('sentiment')) q(qualifier)
)
SELECT * FROM cells"""

REJECTION_SUMMARY = _ANALYZER + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, topic,
  CASE WHEN NOT parsed THEN 'not_json'
       WHEN has_notice THEN 'notice'
       WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
       WHEN id IS NULL THEN 'bad_id'
       ELSE 'bad_text' END AS reason,
  count(*) AS messages, count(DISTINCT value) AS distinct_payloads
FROM parsed
WHERE NOT coalesce(parsed AND lang = 'en' AND id IS NOT NULL AND text IS NOT NULL, false)
GROUP BY ALL"""

LEXICON_COVERAGE = _ANALYZER_SCORED + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE positive_hits + negative_hits = 0) AS no_hit_posts,
       (count(*) FILTER (WHERE positive_hits + negative_hits = 0))::DOUBLE / count(*) AS no_hit_share
FROM keyed GROUP BY ALL"""

RESULT_STORE_MERGE = _ANALYZER_SCORED + "," + _STORE_CTES + """,
fresh AS (SELECT unhex(lpad(hex(id), 16, '0')) AS row_key, * FROM keyed)
SELECT coalesce(n.row_key, o.row_key) AS row_key,
       CASE WHEN n.id IS NOT NULL THEN n.id ELSE o.id END AS id,
       CASE WHEN n.id IS NOT NULL THEN n.text ELSE o.text END AS text,
       CASE WHEN n.id IS NOT NULL THEN n.keywords ELSE o.keywords END AS keywords,
       CASE WHEN n.id IS NOT NULL THEN n.positive_score ELSE o.positive_score END AS positive_score,
       CASE WHEN n.id IS NOT NULL THEN n.negative_score ELSE o.negative_score END AS negative_score,
       CASE WHEN n.id IS NOT NULL THEN n.sentiment ELSE o.sentiment END AS sentiment,
       CASE WHEN n.id IS NOT NULL THEN 'new' ELSE 'stored' END AS origin
FROM stored o FULL OUTER JOIN fresh n ON o.row_key = n.row_key"""

NOTICE_EFFECT = _DETAIL_ALL_TOPICS_SCORED + """,
named AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, deleted_id AS id
  FROM detail WHERE parsed AND deleted_id IS NOT NULL
)
SELECT n.day, count(*) AS notices, count(DISTINCT n.id) AS ids,
       count(DISTINCT n.id) FILTER (WHERE k.id IS NOT NULL) AS removed,
       count(DISTINCT n.id) FILTER (WHERE k.id IS NULL) AS unknown
FROM named n LEFT JOIN (SELECT id FROM keyed) k ON n.id = k.id
GROUP BY n.day"""

AUTHOR_SENTIMENT_DAILY = _DETAIL_ANALYZER_SCORED + """
SELECT screen_name, CAST(created_at AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM keyed WHERE created_at IS NOT NULL GROUP BY ALL"""

HOURLY_ARRIVALS = _DETAIL_ALL_TOPICS + """
SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE parsed AND id IS NOT NULL AND created_at IS NOT NULL) AS timed,
       count(*) FILTER (WHERE parsed AND id IS NOT NULL AND created_at IS NOT NULL
                        AND (epoch_us("timestamp") - epoch_us(created_at))::DOUBLE / 1e6 > 600) AS late
FROM detail GROUP BY ALL"""

TRENDING_KEYWORDS = _DETAIL_ANALYZER_SCORED + """,
posts AS (SELECT id, created_at::DATE AS day, sentiment, tokens FROM keyed WHERE created_at IS NOT NULL),
totals AS (SELECT day, count(*) AS n FROM posts GROUP BY day),
counts AS (
  SELECT day, token, count(*) AS posts, count(*) FILTER (WHERE sentiment = 'positive') AS positive
  FROM (SELECT day, sentiment, unnest(list_distinct(tokens)) AS token FROM posts) WHERE token <> '' GROUP BY day, token
),
earlier AS (SELECT t.day, sum(e.n) AS n FROM totals t JOIN totals e ON e.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY t.day),
expected AS (
  SELECT c.day, c.token, c.posts, c.positive,
         t.n * (coalesce((SELECT sum(b.posts) FROM counts b WHERE b.token = c.token AND b.day BETWEEN c.day - 7 AND c.day - 1), 0)
                / e.n::DOUBLE) AS expected
  FROM counts c JOIN totals t USING (day) JOIN earlier e USING (day)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, token) AS rank
  FROM (SELECT *, round((posts - expected) / sqrt(expected + 1), 6) AS score FROM expected) WHERE score > 0
)
SELECT day, rank, token, posts, positive, expected, score FROM ranked WHERE rank <= 20"""

TERM_SUGGESTIONS = _FEED + f""",
words AS (
  SELECT file_name, line_no, unnest(list_distinct(regexp_extract_all(lower(text), {_WORDS}))) AS word FROM statuses
),
counts AS (
  SELECT term_id, word, count(*) AS posts FROM matches JOIN words USING (file_name, line_no)
  WHERE word NOT IN (SELECT unnest(tw) FROM terms) AND word NOT IN (SELECT entry FROM lexicon_lines WHERE list_name = 'stop')
  GROUP BY term_id, word
),
expected AS (
  SELECT c.*, m.n * (w.n / (SELECT count(*) FROM statuses)::DOUBLE) AS expected
  FROM counts c
  JOIN (SELECT term_id, count(*) AS n FROM matches GROUP BY term_id) m USING (term_id)
  JOIN (SELECT word, count(*) AS n FROM words GROUP BY word) w USING (word)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY score DESC, word) AS rank
  FROM (SELECT *, round((posts - expected) / sqrt(expected + 1), 6) AS score FROM expected) WHERE score > 0
)
SELECT term_id, rank, word, posts, expected, score FROM ranked WHERE rank <= 10"""

MISSED_POSTS_BACKFILL = _DETAIL_ALL_TOPICS_SCORED + "," + _STORE_CTES + """,
posts AS (
  SELECT k.id, k.text, k.keywords, k.positive_score, k.negative_score, k.sentiment,
    CASE WHEN s.row_key IS NULL THEN 'missing'
         WHEN s.text IS NULL OR s.keywords IS NULL OR s.positive_score IS NULL OR s.negative_score IS NULL
              OR s.sentiment IS NULL THEN 'incomplete'
         WHEN s.text <> k.text THEN 'outdated' END AS reason
  FROM keyed k LEFT JOIN stored s ON octet_length(s.row_key) = 8 AND s.id = k.id
  WHERE k.id NOT IN (SELECT deleted_id FROM detail WHERE parsed AND deleted_id IS NOT NULL)
)
SELECT id, reason, text, keywords, positive_score, negative_score, sentiment FROM posts WHERE reason IS NOT NULL"""

BUS_ARCHIVE = """
SELECT DISTINCT "timestamp"::DATE AS day, topic, "partition", "offset", "timestamp", key, value FROM bus_messages"""

SCORE_JOIN_STREAM = _ANALYZER_SCORED + """,
sides AS (SELECT *, time_bucket(INTERVAL 2 SECONDS, "timestamp", TIMESTAMP '1970-01-01') AS window_start FROM result)
SELECT l.window_start, l.id, l.text, l.keywords, l.positive_score, r.negative_score
FROM sides l JOIN sides r USING (window_start, id, text, keywords)"""
