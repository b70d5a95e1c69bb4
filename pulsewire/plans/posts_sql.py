"""DuckDB SQL stating what the post jobs return: parsing, the cleaner, lexicon scores and reports.

Used by the tests to check the Spark jobs; written independently of them
(tokens are scored here by exploding them and joining the lexicon).
"""

_WS = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
_STOP = "('a', 'an', 'and', 'for', 'from', 'in', 'of', 'on', 'the', 'to')"


def _lower(text: str) -> str:
    # Unicode full lower-case: capital I with dot above becomes i plus a combining dot (U+0307).
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def _steps(text: str) -> list[tuple[str, str]]:
    s1 = _lower(text)
    s2 = f"replace({s1}, '''', '')"
    s3 = f"regexp_replace({s2}, '@[a-z0-9_]+', '', 'g')"
    s4 = f"regexp_replace({s3}, '#[a-z0-9_]+', '', 'g')"
    s5 = f"regexp_replace({s4}, 'http[^{_WS}]+', '', 'g')"
    s6 = f"regexp_replace({s5}, '[()!?]', ' ', 'g')"
    s7 = f"regexp_replace({s6}, '\\[[^\\]\\n]*\\]', ' ', 'g')"
    s8 = f"regexp_replace({s7}, '[^a-z0-9]', ' ', 'g')"
    s9 = f"regexp_extract_all({s8}, '[a-z0-9]+')"
    s10 = f"list_filter({s9}, lambda t: t NOT IN {_STOP})"
    s11 = f"array_to_string({s10}, ' ')"
    return [("s1_lower", s1), ("s2_apostrophe", s2), ("s3_mentions", s3), ("s4_hashtags", s4),
            ("s5_links", s5), ("s6_marks", s6), ("s7_brackets", s7), ("s8_ascii", s8),
            ("s9_tokens", s9), ("s10_kept", s10), ("s11_joined", s11)]


def clean_tokens(text: str) -> str:
    return f"CASE WHEN {text} IS NOT NULL THEN {_steps(text)[9][1]} END"


TEXT_CLEAN_SQL = f"""
SELECT tweet_id, text, CASE WHEN text IS NOT NULL THEN {_steps('text')[10][1]} END AS clean_text FROM post_archive
"""

TEXT_CLEAN_STEPS_SQL = "SELECT tweet_id, text, " + ", ".join(
    f"CASE WHEN text IS NOT NULL THEN {expr} END AS {name}" for name, expr in _steps("text")
) + " FROM post_archive"


def score(rows: str, tokens: str) -> str:
    """SQL adding ``polarity`` to ``rows`` (which has a unique ``rid``) from token list column ``tokens``."""
    return f"""
WITH r AS ({rows}),
lex AS (SELECT word, CASE WHEN kind = 'word' THEN score END AS score,
               CASE WHEN kind = 'intensifier' THEN intensity END AS intensity, kind = 'negator' AS neg
        FROM lexicon WHERE word IS NOT NULL AND word <> ''),
t AS (SELECT rid, i, {tokens}[i] AS tok,
             CASE WHEN i > 1 THEN {tokens}[i - 1] END AS p1, CASE WHEN i > 2 THEN {tokens}[i - 2] END AS p2
      FROM (SELECT rid, {tokens}, unnest(range(1, len({tokens}) + 1)) AS i FROM r) x),
v AS (SELECT t.rid,
             least(greatest(w.score * coalesce(l1.intensity, 100), -10000), 10000)
               * CASE WHEN coalesce(l1.neg, false) OR (l1.intensity IS NOT NULL AND coalesce(l2.neg, false))
                      THEN -5 ELSE 10 END AS v
      FROM t JOIN lex w ON w.word = t.tok AND w.score IS NOT NULL
      LEFT JOIN lex l1 ON l1.word = t.p1 LEFT JOIN lex l2 ON l2.word = t.p2),
s AS (SELECT rid, CAST(sum(v) AS BIGINT) AS s, count(*) AS n FROM v GROUP BY rid)
SELECT r.*, CASE WHEN {tokens} IS NULL OR len({tokens}) = 0 THEN NULL
                 WHEN s.n IS NULL THEN 0.0
                 ELSE sign(s.s) * ((2 * abs(s.s) + 1000 * s.n) // (2000 * s.n)) / 100.0 END AS polarity
FROM r LEFT JOIN s USING (rid)
"""


# Post messages decoded: time with offset, else live epoch seconds; text; airline.
POSTS_PARSED_SQL = r"""
SELECT "partition", "offset", "timestamp",
  CASE WHEN j IS NULL THEN NULL
       WHEN regexp_full_match(json_extract_string(j, '$.tweet_created'),
                              '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}')
            AND try_strptime(json_extract_string(j, '$.tweet_created'), '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
         THEN timezone('UTC', try_strptime(json_extract_string(j, '$.tweet_created'), '%Y-%m-%d %H:%M:%S %z'))
       WHEN json_type(j, '$.time') IN ('BIGINT', 'UBIGINT')
         THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$.time') AS BIGINT)))
  END AS tweet_created,
  CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text')
       WHEN json_type(j, '$.text') = 'NULL' THEN NULL
       ELSE CAST(json_extract(j, '$.text') AS VARCHAR) END AS text,
  CASE WHEN json_type(j, '$.airline') = 'VARCHAR' THEN json_extract_string(j, '$.airline')
       WHEN json_type(j, '$.airline') = 'NULL' THEN NULL
       ELSE CAST(json_extract(j, '$.airline') AS VARCHAR) END AS airline,
  value
FROM (SELECT *, CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS j
      FROM post_topic) m
"""

POSTS_PARSE_SQL = f"""SELECT "partition", "offset", tweet_created, text FROM ({POSTS_PARSED_SQL}) p"""

SCORED_MESSAGES_SQL = score(
    f"SELECT row_number() OVER () AS rid, tweet_created, text, airline, {clean_tokens('text')} AS toks "
    f"FROM ({POSTS_PARSED_SQL}) p", "toks")

# Every post message scored, as the scored-posts table holds it.
SENTIMENT_STREAM_SQL = f"""
SELECT tweet_created, text, CAST(polarity AS FLOAT) AS polarity FROM ({SCORED_MESSAGES_SQL}) s
"""

POLARITY_TIMELINE_SQL = f"""
SELECT * FROM ({SENTIMENT_STREAM_SQL}) s
ORDER BY tweet_created ASC NULLS LAST, text ASC NULLS LAST, polarity ASC NULLS LAST LIMIT 10
"""

LATEST_SCORED_POSTS_SQL = f"""
SELECT * FROM ({SENTIMENT_STREAM_SQL}) s
ORDER BY tweet_created DESC NULLS LAST, text ASC NULLS LAST, polarity ASC NULLS LAST LIMIT 10
"""

HOURLY_POLARITY_SQL = f"""
SELECT date_trunc('hour', tweet_created) AS hour, count(*) AS posts, count(polarity) AS scored,
       avg(polarity) AS mean_polarity, count(*) FILTER (WHERE polarity < 0) AS negative
FROM ({SCORED_MESSAGES_SQL}) s WHERE tweet_created IS NOT NULL GROUP BY ALL
"""

POLARITY_BY_AIRLINE_STREAM_SQL = f"""
SELECT airline, count(*) AS posts, count(polarity) AS scored, avg(polarity) AS mean_polarity
FROM ({SCORED_MESSAGES_SQL}) s GROUP BY ALL
"""

POST_MESSAGE_QUARANTINE_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN coalesce(try(json_type(decode(value))), '') <> 'OBJECT' THEN 'not_object'
            WHEN text IS NULL THEN 'no_text'
            WHEN tweet_created IS NULL THEN 'no_time'
            ELSE 'ok' END AS status
FROM ({POSTS_PARSED_SQL}) p
"""

POST_MESSAGE_DEDUP_SQL = r"""
SELECT value, count(*) AS copies, timezone('UTC', min("timestamp")) AS first_timestamp
FROM post_topic WHERE value IS NOT NULL GROUP BY value
"""

_HASHTAGS = r"list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda h: lower(h))"
MENTIONS_SQL = r"list_transform(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1), lambda h: lower(h))"

HASHTAG_WINDOWS_SQL = f"""
WITH h AS (SELECT tweet_created, unnest({_HASHTAGS}) AS hashtag
           FROM ({POSTS_PARSED_SQL}) p WHERE tweet_created IS NOT NULL AND text IS NOT NULL),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, tweet_created) - INTERVAL 15 MINUTE * k AS window_start, hashtag
      FROM h, range(0, 4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS count
FROM w GROUP BY ALL
"""

# ---------------------------------------------------------------- archive

_ARCHIVE_SCORED = score(
    f"SELECT row_number() OVER () AS rid, *, {clean_tokens('text')} AS toks FROM post_archive", "toks")

POST_POLARITY_SQL = f"SELECT tweet_id, text, polarity FROM ({_ARCHIVE_SCORED}) s"

_SENT_SPLIT = f"string_split_regex(regexp_replace(text, '([.!?])[{_WS}]+', '\\1' || chr(1), 'g'), chr(1))"

_SENTENCES = f"""
SELECT row_number() OVER () AS rid, tweet_id, text, position, sentence,
       regexp_extract_all({_lower('sentence')}, '[a-z0-9]+') AS toks
FROM (SELECT tweet_id, text, unnest(s) AS sentence, unnest(range(0, len(s))) AS position
      FROM (SELECT *, {_SENT_SPLIT} AS s FROM post_archive WHERE text IS NOT NULL) a) x
"""

SENTENCE_POLARITY_SQL = f"""
SELECT tweet_id, CAST(position AS INTEGER) AS position, sentence, polarity FROM ({score(_SENTENCES, 'toks')}) s
"""

DOCUMENT_POLARITY_SQL = f"""
WITH d AS (SELECT DISTINCT tweet_id, text FROM post_archive),
s AS (SELECT tweet_id, text, count(*) AS sentences, count(polarity) AS m,
             CAST(sum(CAST(round(polarity * 100) AS BIGINT)) AS BIGINT) AS h
      FROM ({score(_SENTENCES.replace('FROM post_archive', 'FROM (SELECT DISTINCT tweet_id, text FROM post_archive)'), 'toks')}) x
      GROUP BY tweet_id, text)
SELECT d.tweet_id, d.text, coalesce(s.sentences, 0) AS sentences, coalesce(s.m, 0) AS scored_sentences,
       CASE WHEN coalesce(s.m, 0) = 0 THEN NULL
            ELSE sign(s.h) * ((2 * abs(s.h) + s.m) // (2 * s.m)) / 100.0 END AS polarity
FROM d LEFT JOIN s ON d.tweet_id IS NOT DISTINCT FROM s.tweet_id AND d.text IS NOT DISTINCT FROM s.text
"""

WORD_COUNT_CLEAN_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({clean_tokens('text')}) AS word FROM post_archive) w GROUP BY word
"""

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS occurrences, count(DISTINCT tweet_id) AS posts
FROM (SELECT tweet_id, unnest({_HASHTAGS}) AS hashtag FROM post_archive) h GROUP BY hashtag
"""

MENTION_COUNTS_SQL = f"""
SELECT airline, handle, count(*) AS occurrences, count(DISTINCT tweet_id) AS posts
FROM (SELECT airline, tweet_id, unnest({MENTIONS_SQL}) AS handle FROM post_archive) h GROUP BY ALL
"""

NEGATIVE_REASON_COUNTS_SQL = r"""
SELECT airline, negativereason, count(*) AS rows, count(DISTINCT tweet_id) AS posts,
       CAST(avg(CASE WHEN regexp_full_match(negativereason_confidence, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                     THEN CAST(negativereason_confidence AS DECIMAL(20,6)) END) AS DOUBLE) AS mean_confidence
FROM post_archive WHERE airline_sentiment = 'negative' AND negativereason <> ''
GROUP BY ALL
"""

POLARITY_BY_AIRLINE_SQL = f"""
SELECT airline, count(*) AS posts, count(polarity) AS scored, avg(polarity) AS mean_polarity,
       CASE WHEN count(polarity) > 0 THEN count(*) FILTER (WHERE polarity < 0) / count(polarity) END AS negative_share
FROM ({_ARCHIVE_SCORED}) s GROUP BY ALL
"""

SENTIMENT_LABEL_AGREEMENT_SQL = f"""
SELECT airline_sentiment AS label,
       CASE WHEN polarity IS NULL THEN 'none' WHEN polarity > 0 THEN 'positive'
            WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS predicted,
       count(*) AS rows
FROM ({_ARCHIVE_SCORED}) s GROUP BY ALL
"""

TOP_NEGATIVE_POSTS_SQL = f"""
WITH d AS (SELECT DISTINCT airline, tweet_id, text, polarity FROM ({_ARCHIVE_SCORED}) s WHERE polarity IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY airline ORDER BY polarity, tweet_id, text) AS rank FROM d)
SELECT airline, CAST(rank AS INTEGER) AS rank, tweet_id, text, polarity FROM r WHERE rank <= 5
"""

ARCHIVE_TO_TOPIC_SQL = "SELECT * FROM post_archive"

POST_LATENESS_REPORT_SQL = f"""
WITH l AS (SELECT tweet_created, date_diff('microsecond', tweet_created, timezone('UTC', "timestamp")) / 1000000.0 AS lag
           FROM ({POSTS_PARSED_SQL}) p WHERE tweet_created IS NOT NULL)
SELECT CAST(tweet_created AS DATE) AS day, count(*) AS posts, count(*) FILTER (WHERE lag > 3600) AS late_posts,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag < 0) AS negative_lag_posts
FROM l GROUP BY ALL
"""

LEXICON_FROM_LABELS_SQL = f"""
WITH w AS (SELECT DISTINCT tweet_id, airline_sentiment AS label, unnest({clean_tokens('text')}) AS word
           FROM post_archive WHERE airline_sentiment IN ('positive', 'negative')),
t AS (SELECT count(DISTINCT tweet_id) FILTER (WHERE airline_sentiment = 'positive') AS tp,
             count(DISTINCT tweet_id) FILTER (WHERE airline_sentiment = 'negative') AS tn FROM post_archive),
c AS (SELECT word, count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n FROM w GROUP BY word),
r AS (SELECT word, p, n, p * tn - n * tp AS d, p * tn + n * tp AS s FROM c, t WHERE p + n >= 10 AND tp > 0 AND tn > 0)
SELECT word, CAST(sign(d) * ((200 * abs(d) + s) // (2 * s)) AS INTEGER) AS score, p AS positive_posts, n AS negative_posts, l.score AS known_score
FROM r LEFT JOIN lexicon l USING (word) WHERE coalesce(l.kind, 'word') = 'word'
"""
