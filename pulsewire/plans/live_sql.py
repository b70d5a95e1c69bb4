"""DuckDB SQL stating what the live-post jobs return, over tables registered under their names.

Used by the tests to check the Spark jobs; written independently of them.
"""

from pulsewire.plans.feed_sql import FEED_NORMALISE_SQL, FEED_PARSED_SQL
from pulsewire.plans.posts_sql import SCORED_MESSAGES_SQL, clean_tokens, score

# The current version of each edit chain: greatest id, then received last, then the smallest line.
_CURRENT = f"""
SELECT * FROM (
  SELECT *, coalesce(first_edit_id, id) AS chain_id, row_number() OVER (
    PARTITION BY coalesce(first_edit_id, id) ORDER BY TRY_CAST(id AS BIGINT) DESC, received_at DESC, encode(line)) AS place
  FROM ({FEED_PARSED_SQL}) f WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
) v WHERE place = 1 AND lang = 'en'
"""

LIVE_FEED_SCORED_SQL = "SELECT chain_id, id, created_at, text, CAST(polarity AS DOUBLE) AS polarity FROM (" + score(
    f"SELECT row_number() OVER () AS rid, chain_id, id, created_at, text, {clean_tokens('text')} AS toks FROM ({_CURRENT}) c", "toks") + ") s"

NEGATIVE_SPIKE_ALERTS_SQL = f"""
WITH h AS (SELECT airline, date_trunc('hour', tweet_created) AS hour, count(*) AS posts, count(*) FILTER (WHERE polarity < 0) AS negative
           FROM ({SCORED_MESSAGES_SQL}) s WHERE tweet_created IS NOT NULL GROUP BY ALL),
b AS (SELECT h.*, (SELECT coalesce(sum(e.negative), 0) FROM h e
                   WHERE e.airline IS NOT DISTINCT FROM h.airline AND e.hour < h.hour AND e.hour >= h.hour - INTERVAL 24 HOUR) AS before
      FROM h)
SELECT airline, hour, posts, negative, before / 24.0 AS baseline, negative >= 5 AND negative * 24 > 3 * before AS alert FROM b
"""

# What both producers publish, as messages on one topic: archived rows have their own time, live posts the message's.
_PUBLISHED = f"""
SELECT CASE WHEN regexp_full_match(tweet_created, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}')
            THEN timezone('UTC', try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z')) END AS tweet_created, text FROM post_archive
UNION ALL SELECT timezone('UTC', to_timestamp("time")), text FROM ({FEED_NORMALISE_SQL}) n
"""

POSTS_END_TO_END_SQL = "SELECT tweet_created, text, CAST(polarity AS FLOAT) AS polarity FROM (" + score(
    f"SELECT row_number() OVER () AS rid, tweet_created, text, {clean_tokens('text')} AS toks FROM ({_PUBLISHED}) p", "toks") + ") s"
