"""DuckDB SQL stating what the account reports and the word count return.

Used by the tests to check the Spark jobs; written independently of them.
"""

SEGMENT_VALUES_SQL = "SELECT DISTINCT job FROM accounts"

SEGMENT_ROWS_SQL = """
SELECT *, age * 2 AS age_new, balance * 3 AS balance_new FROM accounts WHERE job = 'management'
"""

SQUARE_NUMBERS_SQL = "SELECT campaign, campaign * campaign AS campaign_squared FROM accounts"



def _half_even(num: str, den: str) -> str:
    # num / den rounded to an integer, halves to even, in exact integer arithmetic (den > 0).
    r = f"((({num}) % ({den}) + ({den})) % ({den}))"
    q = f"((({num}) - {r}) // ({den}))"
    return (f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 <> 0) "
            f"THEN {q} + 1 ELSE {q} END)")


SEGMENT_KPI_REPORT_SQL = f"""
WITH a AS (
  SELECT job, count(*) AS accounts, CAST(sum(age) AS BIGINT) AS age_sum, count(age) AS age_n,
         count(*) FILTER (WHERE marital = 'married') AS married_count,
         CAST(sum(balance) AS BIGINT) AS bal_sum, count(balance) AS bal_n
  FROM accounts WHERE job IS NOT NULL GROUP BY job)
SELECT job, accounts,
       age_sum / age_n AS mean_age,
       {_half_even("age_sum", "age_n")} AS age_kpi,
       {_half_even("age_sum", "age_n")} - 10 AS age_delta,
       married_count, married_count - 10 AS married_delta,
       bal_sum / bal_n AS mean_balance,
       {_half_even("bal_sum * 100", "bal_n")} / 100.0 AS balance_kpi,
       CASE WHEN married_count > 0 THEN -100 * {_half_even("bal_sum", "bal_n * married_count")} END
         AS balance_delta
FROM a
"""

SEGMENT_CUBE_SQL = """
SELECT CAST(grouping(job, marital, education) AS INTEGER) AS "grouping", job, marital, education,
       count(*) AS accounts, avg(age) AS mean_age, avg(balance) AS mean_balance
FROM accounts GROUP BY CUBE (job, marital, education)
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines) w
GROUP BY word
"""
