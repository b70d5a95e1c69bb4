"""DuckDB SQL stating what the product, warehouse and profile jobs return, over tables registered under their names.

Used by the tests to check the Spark jobs; written independently of them.
"""

from pulsewire.plans.orders_sql import ORDERS_CLEANSED_SQL
from pulsewire.plans.posts_sql import MENTIONS_SQL

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH p AS (SELECT "StockCode", CAST("InvoiceDate" AS DATE) AS d, "Price" AS price, count(*) AS n FROM ({ORDERS_CLEANSED_SQL}) c
           WHERE "Cancelled" = '0' AND "StockCode" IS NOT NULL AND "InvoiceDate" IS NOT NULL AND "Price" > 0 GROUP BY ALL),
daily AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY "StockCode", d ORDER BY n DESC, price) = 1),
s AS (SELECT *, lag(price) OVER (PARTITION BY "StockCode" ORDER BY d) AS previous_price FROM daily)
SELECT "StockCode", d AS valid_from, lead(d) OVER (PARTITION BY "StockCode" ORDER BY d) - 1 AS valid_to, price, previous_price
FROM s WHERE previous_price IS DISTINCT FROM price
"""

ORDERS_STAR_SCHEMA_SQL = f"""
WITH f AS ({ORDERS_CLEANSED_SQL}),
n AS (SELECT "StockCode", "Description" AS product_name, count(*) AS n FROM f
      WHERE "Description" IS NOT NULL AND "Description" <> 'Description Not Provided' GROUP BY ALL),
p AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY "StockCode" ORDER BY n DESC, encode(product_name)) = 1),
c AS (SELECT "CustomerID", CAST(min("InvoiceDate") AS DATE) AS customer_since FROM f WHERE "CustomerID" <> '' GROUP BY ALL)
SELECT "partition", "offset", "Invoice", "InvoiceDate", f."StockCode", product_name, f."CustomerID", customer_since, "Country", "Cancelled",
       "Quantity", "Price", CAST(total_dec AS DOUBLE) AS "Total"
FROM f LEFT JOIN p ON p."StockCode" = f."StockCode" LEFT JOIN c ON c."CustomerID" = f."CustomerID"
"""

# Mentions either way; the influences themselves come from rounds that no single statement states.
ACCOUNT_MENTIONS_SQL = f"""
WITH p AS (SELECT translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a, {MENTIONS_SQL} AS m FROM post_archive),
l AS (SELECT DISTINCT a, unnest(m) AS b FROM p),
n AS (SELECT a AS account FROM p WHERE a <> '' UNION SELECT b FROM l)
SELECT account, (SELECT count(*) FROM l WHERE a = account AND b <> a) AS mentions,
       (SELECT count(*) FROM l WHERE b = account AND a <> b AND a <> '') AS mentioned_by FROM n
"""


def profile_sql(table: str, columns: dict[str, bool]) -> str:
    """Profile of a table whose columns are given with whether they hold text."""
    def one(name: str, text: bool) -> str:
        order = f'encode("{name}")' if text else f'"{name}"'
        blank = f"""count(*) FILTER (WHERE trim("{name}", ' ') = '')""" if text else "0"
        top = f'FROM {table} WHERE "{name}" IS NOT NULL GROUP BY "{name}" ORDER BY count(*) DESC, {order} LIMIT 1'
        return f"""SELECT '{table}', '{name}', count(*), count(*) - count("{name}"), {blank}, count(DISTINCT "{name}"),
            CAST(arg_min("{name}", {order}) AS VARCHAR), CAST(arg_max("{name}", {order}) AS VARCHAR),
            (SELECT CAST("{name}" AS VARCHAR) {top}), coalesce((SELECT count(*) {top}), 0) FROM {table}"""
    return " UNION ALL ".join(one(name, text) for name, text in columns.items())


_POST_FIELDS = ("tweet_id", "airline_sentiment", "airline_sentiment_confidence", "negativereason", "negativereason_confidence", "airline",
                "airline_sentiment_gold", "name", "negativereason_gold", "retweet_count", "text", "tweet_coord", "tweet_created", "tweet_location", "user_timezone")
_ACCOUNT_FIELDS = {
    "age": False, "job": True, "marital": True, "education": True, "credit_default": True, "balance": False, "housing": True, "loan": True,
    "contact": True, "day": False, "month": True, "duration": False, "campaign": False, "pdays": False, "previous": False, "poutcome": True}

CSV_PROFILE_SQL = profile_sql("post_archive", dict.fromkeys(_POST_FIELDS, True)) + " UNION ALL " + profile_sql("accounts", _ACCOUNT_FIELDS)
