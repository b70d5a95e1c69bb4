"""DuckDB SQL stating what the customer jobs return, over tables registered under their names.

Used by the tests to check the Spark jobs; written independently of them.
"""

from pulsewire.plans.orders_sql import NUMBER_PATTERN, ORDERS_CLEANSED_SQL, ORDERS_PARSE_SQL

REFUND_MATCHES_SQL = f"""
WITH first_copies AS (SELECT "partition", "offset" FROM order_topic
                      QUALIFY row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") = 1),
lines AS (SELECT "Invoice", "CustomerID", "StockCode", try_strptime("InvoiceDate", '%Y-%m-%d %H:%M:%S') AS d,
                 CAST(trim("Quantity") AS DECIMAL(28,9)) AS q
          FROM (SELECT DISTINCT * FROM ({ORDERS_PARSE_SQL}) a) p JOIN first_copies USING ("partition", "offset")
          WHERE "Invoice" IS NOT NULL AND "StockCode" IS NOT NULL AND "CustomerID" <> ''
            AND regexp_full_match("InvoiceDate", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            AND regexp_full_match(trim("Quantity"), {NUMBER_PATTERN})),
g AS (SELECT "Invoice", "CustomerID", "StockCode", starts_with("Invoice", 'C') AS refund, min(d) AS d, CAST(abs(sum(q)) AS DOUBLE) AS units
      FROM lines WHERE d IS NOT NULL AND CASE WHEN starts_with("Invoice", 'C') THEN q < 0 ELSE q > 0 END GROUP BY ALL)
SELECT r."Invoice", r."CustomerID", r."StockCode", r.d AS refund_date, r.units AS refund_units,
       s."Invoice" AS sale_invoice, s.d AS sale_date, s.units AS sale_units
FROM (SELECT * FROM g WHERE refund) r LEFT JOIN (SELECT * FROM g WHERE NOT refund) s
  ON s."CustomerID" = r."CustomerID" AND s."StockCode" = r."StockCode" AND s.d <= r.d
QUALIFY row_number() OVER (PARTITION BY r."Invoice", r."CustomerID", r."StockCode" ORDER BY s.d DESC NULLS LAST, encode(s."Invoice") DESC) = 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT "CustomerID" AS customer, CAST(date_trunc('month', "InvoiceDate") AS DATE) AS month, total_dec
           FROM ({ORDERS_CLEANSED_SQL}) c WHERE "Cancelled" = '0' AND "InvoiceDate" IS NOT NULL AND "CustomerID" <> ''),
c AS (SELECT customer, min(month) AS cohort FROM s GROUP BY customer),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, cohort_size, count(DISTINCT customer) AS customers, count(DISTINCT customer) / cohort_size AS retention,
       coalesce(CAST(sum(total_dec) AS DOUBLE), 0) AS revenue
FROM s JOIN c USING (customer) JOIN n USING (cohort) GROUP BY cohort, month, cohort_size
"""
