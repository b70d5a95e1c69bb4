"""DuckDB SQL stating what the live-feed jobs return.

Used by the tests to check the Spark jobs; written independently of them.
"""

FEED_PARSED_SQL = r"""
SELECT received_at, id, created_at, lang, text, edits, rule_ids, first_edit_id, line FROM (
SELECT timezone('UTC', received_at) AS received_at,
       json_extract_string(j, '$.data.id') AS id,
       try_strptime(json_extract_string(j, '$.data.created_at'), '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at,
       json_extract_string(j, '$.data.lang') AS lang,
       json_extract_string(j, '$.data.text') AS text,
       CASE WHEN json_type(j, '$.data.edit_history_tweet_ids') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.data.edit_history_tweet_ids') AS INTEGER) END AS edits,
       CASE WHEN json_type(j, '$.matching_rules') = 'ARRAY'
            THEN json_extract_string(j, '$.matching_rules[*].id') END AS rule_ids,
       json_extract_string(j, '$.data.edit_history_tweet_ids[0]') AS first_edit_id,
       json_type(j, '$.data') AS data_type, line
FROM (SELECT received_at, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS j, line FROM feed_capture) f
) x WHERE data_type = 'OBJECT'
"""

FEED_PARSE_SQL = f"""
SELECT received_at, id, created_at, lang, text, edits, rule_ids FROM ({FEED_PARSED_SQL}) f
"""

FEED_LANGUAGE_COUNTS_SQL = f"""
SELECT lang, count(*) AS envelopes, count(DISTINCT id) AS posts FROM ({FEED_PARSED_SQL}) f GROUP BY lang
"""

FEED_EDIT_LATEST_SQL = f"""
WITH c AS (SELECT first_edit_id AS chain_id, id, text, TRY_CAST(id AS BIGINT) AS n
           FROM ({FEED_PARSED_SQL}) f WHERE id IS NOT NULL AND edits > 0)
SELECT chain_id, arg_max(id, n) AS id, count(DISTINCT id) AS versions, arg_max(text, n) AS text
FROM c GROUP BY chain_id
"""

FEED_NORMALISE_SQL = f"""
SELECT CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS "time", text
FROM ({FEED_PARSED_SQL}) f WHERE lang = 'en'
"""
