"""DuckDB SQL stating what the order jobs return, over tables registered under their names.

Used by the tests to check the Spark jobs; written independently of them.
"""

# Order messages parsed: the eight members as strings (a bare NaN member reads 'NaN').
ORDERS_PARSED_SQL = r"""
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value,
       CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS j
FROM order_topic
"""


def _member(name: str) -> str:
    return f"""CASE WHEN json_type(j, '$.{name}') = 'NULL' THEN NULL
             WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}')
             ELSE CAST(json_extract(j, '$.{name}') AS VARCHAR) END"""


ORDER_FIELDS = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country")

ORDERS_PARSE_SQL = (
    "WITH p AS (" + ORDERS_PARSED_SQL + ")\nSELECT \"partition\", \"offset\", "
    + ", ".join(f'{_member(f)} AS "{f}"' for f in ORDER_FIELDS)
    + ', "timestamp" FROM p'
)

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"


def _amount(c: str) -> str:
    num = f"CASE WHEN regexp_full_match(trim({c}), {NUMBER_PATTERN}) THEN CAST(trim({c}) AS DECIMAL(20,6)) END"
    return f"(CASE WHEN ({num}) < 0 THEN CAST(0 AS DECIMAL(20,6)) ELSE ({num}) END)"


# Cleansed order lines, with the exact decimal total as total_dec and quantity as qty_dec.
ORDERS_CLEANSED_SQL = f"""
SELECT "partition", "offset", "Invoice", "StockCode",
       CASE WHEN lower(trim("Description")) = 'nan' THEN 'Description Not Provided' ELSE "Description" END AS "Description",
       CAST({_amount('"Quantity"')} AS DOUBLE) AS "Quantity",
       CASE WHEN regexp_full_match("InvoiceDate", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN try_strptime("InvoiceDate", '%Y-%m-%d %H:%M:%S') END AS "InvoiceDate",
       CAST({_amount('"Price"')} AS DOUBLE) AS "Price",
       "CustomerID", "Country",
       CASE WHEN starts_with("Invoice", 'C') THEN '1' ELSE '0' END AS "Cancelled",
       round({_amount('"Price"')} * {_amount('"Quantity"')}, 2) AS total_dec,
       {_amount('"Quantity"')} AS qty_dec
FROM ({ORDERS_PARSE_SQL}) parsed
WHERE "CustomerID" IS NOT NULL
"""

ORDERS_CLEANSE_SQL = f"""
SELECT "partition", "offset", "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
       "CustomerID", "Country", "Cancelled", CAST(total_dec AS DOUBLE) AS "Total"
FROM ({ORDERS_CLEANSED_SQL}) c
"""

_CLEAN = f"({ORDERS_CLEANSED_SQL})"

INVOICE_TOTALS_SQL = f"""
SELECT "Invoice", "InvoiceDate", "CustomerID", "Country", "Cancelled", CAST(sum(total_dec) AS DOUBLE) AS total_amount
FROM {_CLEAN} c
GROUP BY ALL
"""

ORDER_LINE_QUARANTINE_SQL = f"""
SELECT "partition", "offset",
  CASE WHEN value IS NULL OR coalesce(try(json_type(decode(value))), '') <> 'OBJECT' THEN 'no_payload'
       WHEN "CustomerID" IS NULL THEN 'no_customer'
       WHEN NOT coalesce(regexp_full_match(trim("Price"), {NUMBER_PATTERN}), false) THEN 'bad_price'
       WHEN NOT coalesce(regexp_full_match(trim("Quantity"), {NUMBER_PATTERN}), false) THEN 'bad_quantity'
       WHEN NOT coalesce(regexp_full_match("InvoiceDate", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'), false) THEN 'bad_date'
       ELSE 'ok' END AS status
FROM (SELECT p.*, t.value FROM ({ORDERS_PARSE_SQL}) p JOIN order_topic t USING ("partition", "offset")) x
"""

DAILY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT CAST("InvoiceDate" AS DATE) AS day, "Country",
       coalesce(CAST(sum(total_dec) AS DOUBLE), 0.0) AS revenue,
       count(DISTINCT "Invoice") AS invoices, count(*) AS lines
FROM {_CLEAN} c WHERE "Cancelled" = '0' AND "InvoiceDate" IS NOT NULL
GROUP BY ALL
"""

PRODUCT_REVENUE_TOP_SQL = f"""
WITH per AS (
  SELECT "StockCode", coalesce(sum(total_dec), 0) AS rev, count(*) AS lines, CAST(sum(qty_dec) AS DOUBLE) AS units
  FROM {_CLEAN} c WHERE "Cancelled" = '0' AND "StockCode" IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, "StockCode") AS INTEGER) AS rank, "StockCode",
       CAST(rev AS DOUBLE) AS revenue, lines, units
FROM per ORDER BY rev DESC, "StockCode" LIMIT 20
"""

CUSTOMER_RFM_SQL = f"""
SELECT "CustomerID",
       max("InvoiceDate") FILTER (WHERE "Cancelled" = '0') AS last_purchase,
       CAST(floor(date_diff('microsecond', max("InvoiceDate") FILTER (WHERE "Cancelled" = '0'),
                            TIMESTAMP '2026-03-01 00:00:00') / 86400000000.0) AS INTEGER) AS recency_days,
       count(DISTINCT "Invoice") FILTER (WHERE "Cancelled" = '0') AS frequency,
       coalesce(CAST(sum(total_dec) FILTER (WHERE "Cancelled" = '0') AS DOUBLE), 0.0) AS monetary,
       count(DISTINCT "Invoice") FILTER (WHERE "Cancelled" = '1') AS cancelled_invoices
FROM {_CLEAN} c WHERE "CustomerID" <> ''
GROUP BY ALL
"""

CANCELLATION_RATE_BY_COUNTRY_SQL = f"""
SELECT "Country", count(DISTINCT "Invoice") AS invoices,
       count(DISTINCT "Invoice") FILTER (WHERE "Cancelled" = '1') AS cancelled,
       CASE WHEN count(DISTINCT "Invoice") > 0
            THEN count(DISTINCT "Invoice") FILTER (WHERE "Cancelled" = '1') / count(DISTINCT "Invoice") END AS rate
FROM {_CLEAN} c GROUP BY ALL
"""

BASKET_SIZE_STATS_SQL = f"""
WITH s AS (SELECT * FROM {_CLEAN} c WHERE "Cancelled" = '0'),
inv AS (SELECT "Invoice", count(*) AS lines, coalesce(sum(qty_dec), 0) AS units FROM s GROUP BY ALL),
ic AS (SELECT DISTINCT "Invoice", "Country" FROM s)
SELECT ic."Country", count(*) AS invoices, avg(lines) AS mean_lines, max(lines) AS max_lines,
       CAST(avg(units) AS DOUBLE) AS mean_units, CAST(max(units) AS DOUBLE) AS max_units
FROM inv JOIN ic ON inv."Invoice" IS NOT DISTINCT FROM ic."Invoice"
GROUP BY ALL
"""

REVENUE_ROLLUP_SQL = f"""
WITH s AS (SELECT "Country", CAST(date_trunc('month', "InvoiceDate") AS DATE) AS month, total_dec
           FROM {_CLEAN} c WHERE "Cancelled" = '0' AND "InvoiceDate" IS NOT NULL)
SELECT CAST(CASE grouping("Country", month) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       "Country", month, coalesce(CAST(sum(total_dec) AS DOUBLE), 0.0) AS revenue, count(*) AS lines
FROM s GROUP BY ROLLUP ("Country", month)
"""

CUSTOMER_SESSIONS_SQL = f"""
WITH inv AS (
  SELECT "CustomerID", "Invoice", min("InvoiceDate") AS t, coalesce(sum(total_dec), 0) AS rev
  FROM {_CLEAN} c WHERE "Cancelled" = '0' AND "InvoiceDate" IS NOT NULL AND "CustomerID" <> ''
  GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR date_diff('microsecond', lag(t) OVER w, t) > 1800000000
                 THEN 1 ELSE 0 END AS new_session
  FROM inv WINDOW w AS (PARTITION BY "CustomerID" ORDER BY t)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY "CustomerID" ORDER BY t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT "CustomerID", min(t) AS session_start, max(t) AS session_end, count(*) AS invoices,
       CAST(sum(rev) AS DOUBLE) AS revenue
FROM numbered GROUP BY "CustomerID", sid
"""

ORDER_LATENESS_REPORT_SQL = f"""
WITH p AS (
  SELECT "timestamp", try_strptime("InvoiceDate", '%Y-%m-%d %H:%M:%S') AS t
  FROM ({ORDERS_PARSE_SQL}) x
  WHERE regexp_full_match("InvoiceDate", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
l AS (SELECT t, date_diff('microsecond', t, "timestamp") / 1000000.0 AS lag FROM p WHERE t IS NOT NULL)
SELECT CAST(t AS DATE) AS day, count(*) AS lines, count(*) FILTER (WHERE lag > 3600) AS late_lines,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag < 0) AS negative_lag_lines
FROM l GROUP BY ALL
"""

PRODUCT_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT "Invoice", "StockCode" FROM {_CLEAN} c
           WHERE "Cancelled" = '0' AND "StockCode" IS NOT NULL),
p AS (SELECT x."StockCode" AS item_a, y."StockCode" AS item_b, count(*) AS invoices
      FROM b x JOIN b y ON x."Invoice" IS NOT DISTINCT FROM y."Invoice" AND x."StockCode" < y."StockCode"
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY invoices DESC, item_a, item_b) AS INTEGER) AS rank, item_a, item_b, invoices
FROM p ORDER BY invoices DESC, item_a, item_b LIMIT 100
"""

TOPIC_TO_LANDING_SQL = r"""
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", value
FROM (SELECT * FROM post_topic UNION ALL SELECT * FROM order_topic) t
"""

ORDER_RETURNS_BY_PRODUCT_SQL = f"""
WITH p AS (
  SELECT "Invoice", "StockCode",
         CASE WHEN regexp_full_match(trim("Quantity"), {NUMBER_PATTERN}) THEN CAST(trim("Quantity") AS DECIMAL(20,6)) END AS q,
         {_amount('"Price"')} AS price
  FROM ({ORDERS_PARSE_SQL}) x
  WHERE "CustomerID" IS NOT NULL AND starts_with("Invoice", 'C') AND "StockCode" IS NOT NULL),
r AS (SELECT *, CASE WHEN q < 0 THEN -q END AS returned FROM p)
SELECT "StockCode", count(DISTINCT "Invoice") AS invoices, count(*) AS lines,
       CAST(coalesce(sum(returned), 0) AS DOUBLE) AS units,
       CAST(coalesce(sum(round(price * returned, 2)), 0) AS DOUBLE) AS value
FROM r GROUP BY "StockCode"
"""
