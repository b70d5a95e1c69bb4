"""Batch jobs over the orders topic: parsing, cleansing, invoice totals and retail reports.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Money is summed as DECIMAL and turned into a double only in the result, so a
total does not depend on how partitions were combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.functions.numbers import DECIMAL_PATTERN, parse_decimal
from pulsewire.functions.orders import INVOICE_KEYS, amount, cleanse_orders, line_total
from pulsewire.operators.partitions import spread
from pulsewire.operators.sessions import sessionize
from pulsewire.operators.topk import top_k
from pulsewire.session import run_folder, use_utc

# Reference instant for recency: the end of the observed order period.
RFM_REFERENCE_TIME = "2026-03-01 00:00:00"


def orders_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every order message decoded into its eight raw strings and the broker timestamp."""
    use_utc(spark)
    return M.parse_orders(spread(read_table(spark, base, "order_topic")))


def orders_cleanse(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed order lines with typed values and exact line totals."""
    return cleanse_orders(orders_parse(spark, base)).drop("total_dec", "quantity_dec")


def _cleansed(spark: SparkSession, base: str) -> DataFrame:
    return cleanse_orders(orders_parse(spark, base))


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return _cleansed(spark, base).where(F.col("Cancelled") == "0")


def _money(c) -> F.Column:
    return F.sum(c).cast("double")


def invoice_totals_of(lines: DataFrame) -> DataFrame:
    """Exact total amount per invoice key over cleansed lines (NULL keys form groups)."""
    return lines.groupBy(*INVOICE_KEYS).agg(_money("total_dec").alias("total_amount"))


def invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total amount per invoice over all cleansed lines; retried copies count again."""
    return invoice_totals_of(_cleansed(spark, base))


def order_line_quarantine(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Route every order message: good lines to a cleansed table, the others to a quarantine table.

    Writes ``cleansed`` (typed lines with their totals) and ``checked/usable=false``
    (raw value and status of every other message) under ``folder``, by default a
    new run folder. Returns the status of every message: its first validation
    failure, or ``ok``.
    """
    use_utc(spark)
    folder = folder or run_folder(spark, "order-quarantine")
    lines = order_line_status(spread(read_table(spark, base, "order_topic")))
    ok = F.col("status") == "ok"
    lines.withColumn("value", F.when(~ok, F.col("value"))).withColumn("usable", ok) \
        .write.partitionBy("usable").parquet(f"{folder}/checked")
    checked = spark.read.schema(lines.schema.add("usable", "boolean")).parquet(f"{folder}/checked")
    cleanse_orders(checked.where("usable")).drop("total_dec", "quantity_dec").write.parquet(f"{folder}/cleansed")
    return checked.select("partition", "offset", "status")


def order_line_status(topic: DataFrame) -> DataFrame:
    """Order messages (partition, offset, raw value, parsed fields) plus a ``status`` column.

    The first check that fails names the status: ``no_payload`` (NULL or not a
    JSON object), ``no_customer``, ``bad_price``, ``bad_quantity`` (not a plain
    decimal number after trimming blanks), ``bad_date`` (not
    ``yyyy-MM-dd HH:mm:ss``); otherwise ``ok``.
    """
    parsed = M.parse_orders(topic, keep=("partition", "offset", "value"), is_object="is_object")

    def is_number(c: str) -> F.Column:
        return F.coalesce(F.trim(c).rlike(DECIMAL_PATTERN), F.lit(False))

    status = (
        F.when(~F.col("is_object"), "no_payload")
        .when(F.col("CustomerID").isNull(), "no_customer")
        .when(~is_number("Price"), "bad_price")
        .when(~is_number("Quantity"), "bad_quantity")
        .when(~F.coalesce(F.col("InvoiceDate").rlike(M.INVOICE_DATE_PATTERN), F.lit(False)), "bad_date")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("is_object")


def daily_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Sales revenue, invoices and lines per UTC day and country."""
    s = _sales(spark, base).where(F.col("InvoiceDate").isNotNull())
    return s.groupBy(F.to_date("InvoiceDate").alias("day"), "Country").agg(
        F.coalesce(_money("total_dec"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("Invoice").alias("invoices"),
        F.count("*").alias("lines"),
    )


def product_revenue_top(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest sales revenue, ranked."""
    s = _sales(spark, base).where(F.col("StockCode").isNotNull())
    per = s.groupBy("StockCode").agg(
        F.coalesce(F.sum("total_dec"), F.lit(0)).alias("rev_dec"),
        F.count("*").alias("lines"),
        F.sum("quantity_dec").cast("double").alias("units"),
    )
    top = top_k(per, k, [F.desc("rev_dec"), F.asc("StockCode")])
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rev_dec"), F.asc("StockCode"))).cast("int").alias("rank"),
        "StockCode", F.col("rev_dec").cast("double").alias("revenue"), "lines", "units")


def customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, for retail segmentation."""
    c = _cleansed(spark, base).where(F.col("CustomerID") != "")
    ref = F.to_timestamp(F.lit(RFM_REFERENCE_TIME))
    # One row per invoice first, so that counting invoices needs no distinct count.
    invoices = c.groupBy("CustomerID", "Invoice", "Cancelled").agg(F.max("InvoiceDate").alias("last"), F.sum("total_dec").alias("spent"))
    sale, named = F.col("Cancelled") == "0", F.col("Invoice").isNotNull()
    out = invoices.groupBy("CustomerID").agg(
        F.max(F.when(sale, F.col("last"))).alias("last_purchase"),
        F.count_if(sale & named).alias("frequency"),
        F.coalesce(F.sum(F.when(sale, F.col("spent"))), F.lit(0)).cast("double").alias("monetary"),
        F.count_if(~sale & named).alias("cancelled_invoices"),
    )
    secs = F.unix_micros(ref) - F.unix_micros("last_purchase")
    recency = F.floor(secs / F.lit(86_400_000_000)).cast("int")
    return out.select("CustomerID", "last_purchase", recency.alias("recency_days"),
                      "frequency", "monetary", "cancelled_invoices")


def cancellation_rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Share of invoices that are cancellations, per country."""
    c = _cleansed(spark, base)
    inv = F.count_distinct("Invoice")
    canc = F.count_distinct(F.when(F.col("Cancelled") == "1", F.col("Invoice")))
    return c.groupBy("Country").agg(inv.alias("invoices"), canc.alias("cancelled")).select(
        "Country", "invoices", "cancelled",
        F.when(F.col("invoices") > 0, F.col("cancelled") / F.col("invoices")).alias("rate"))


def basket_size_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean and maximum lines and units per sale invoice, per country."""
    s = _sales(spark, base)
    per_invoice = s.groupBy("Invoice").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("quantity_dec"), F.lit(0)).alias("units"),
        F.collect_set(F.struct("Country")).alias("countries"),
    )
    rows = per_invoice.select("lines", "units", F.explode("countries").alias("c")).select(
        F.col("c.Country").alias("Country"), "lines", "units")
    return rows.groupBy("Country").agg(
        F.count("*").alias("invoices"),
        F.avg("lines").alias("mean_lines"),
        F.max("lines").alias("max_lines"),
        F.avg("units").cast("double").alias("mean_units"),
        F.max("units").cast("double").alias("max_units"),
    )


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Sales revenue by country and month with country subtotals and a grand total."""
    s = _sales(spark, base).where(F.col("InvoiceDate").isNotNull()) \
        .withColumn("month", F.trunc(F.to_date("InvoiceDate"), "month"))
    r = s.rollup("Country", "month").agg(
        F.grouping_id().alias("gid"),
        F.coalesce(_money("total_dec"), F.lit(0.0)).alias("revenue"),
        F.count("*").alias("lines"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return r.select(level.alias("level"), "Country", "month", "revenue", "lines")


def customer_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's purchases grouped into sessions split by more than ``gap_minutes`` idle."""
    s = _sales(spark, base).where(F.col("InvoiceDate").isNotNull() & (F.col("CustomerID") != ""))
    inv = s.groupBy("CustomerID", "Invoice").agg(
        F.min("InvoiceDate").alias("t"), F.coalesce(F.sum("total_dec"), F.lit(0)).alias("rev"))
    return sessionize(inv, "CustomerID", "t", gap_minutes * 60, {"rev": "revenue"})


def order_lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of invoice time: lines, late lines, the largest lag and negative lags."""
    p = orders_parse(spark, base)
    t = M.invoice_time(F.col("InvoiceDate"))
    lag = (F.unix_micros("timestamp") - F.unix_micros("t")) / F.lit(1_000_000.0)
    q = p.select(F.col("timestamp"), t.alias("t")).where(F.col("t").isNotNull()).withColumn("lag", lag)
    return q.groupBy(F.to_date("t").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("lag") > 3600).alias("late_lines"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") < 0).alias("negative_lag_lines"),
    )


def distinct_customers_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Lines and approximate distinct customers per country and UTC month."""
    c = _cleansed(spark, base).where(F.col("InvoiceDate").isNotNull())
    return c.groupBy("Country", F.trunc(F.to_date("InvoiceDate"), "month").alias("month")).agg(
        F.count("*").alias("lines"), F.approx_count_distinct("CustomerID", rsd).alias("customers"))


def sale_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (Invoice, StockCode) pairs of sale lines: the content of each basket.

    They are stored in a run folder, as item-set searches read them several times.
    """
    s = _sales(spark, base).where(F.col("StockCode").isNotNull())
    path = f"{run_folder(spark, 'baskets')}/baskets"
    s.select("Invoice", "StockCode").distinct().write.parquet(path)
    return spark.read.parquet(path)


def product_pairs(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together on the most sale invoices."""
    from pulsewire.operators.itemsets import top_pairs

    return top_pairs(sale_baskets(spark, base), "Invoice", "StockCode", k)


def frequent_itemsets(spark: SparkSession, base: str, min_support: float = 0.02) -> DataFrame:
    """Every closed product set on at least ``min_support`` of sale invoices: any further product lowers its count."""
    from pulsewire.operators.itemsets import closed_frequent_sets

    return closed_frequent_sets(sale_baskets(spark, base), "Invoice", "StockCode", min_support)


def customer_segments_kmeans(spark: SparkSession, base: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers clustered into ``k`` segments by scaled recency, frequency and monetary value."""
    from pulsewire.operators.clustering import kmeans_segments

    rfm = customer_rfm(spark, base).where(F.col("recency_days").isNotNull())
    return kmeans_segments(rfm, "CustomerID", ["recency_days", "frequency", "monetary"], k, seed)


def order_returns_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled units and value per product, from the signed quantities the cleanse clamps to zero.

    Cancellation lines (Invoice starting with ``C``, customer present) carry
    negative quantities; cleansing sets them to zero so invoice totals ignore
    refunds. This report keeps them: per StockCode the cancelled invoices and
    lines, returned units (minus the negative quantities) and their value
    (price, negatives as zero, times returned units, rounded to cents per line).
    """
    p = orders_parse(spark, base).where(
        F.col("CustomerID").isNotNull() & F.col("Invoice").startswith("C") & F.col("StockCode").isNotNull())
    qty = parse_decimal(F.col("Quantity"))
    returned = F.when(qty < 0, -qty)
    value = line_total(amount(F.col("Price")), returned)
    return p.groupBy("StockCode").agg(
        F.count_distinct("Invoice").alias("invoices"),
        F.count("*").alias("lines"),
        F.coalesce(F.sum(returned), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("double").alias("value"),
    )
