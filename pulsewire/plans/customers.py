"""What customers do over time: refunds and the sales behind them, coming back, and what to offer them next.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.functions.numbers import parse_decimal
from pulsewire.functions.orders import cancelled_flag, cleanse_orders
from pulsewire.operators.asof import latest_before
from pulsewire.operators.partitions import spread
from pulsewire.operators.recommend import offer_products
from pulsewire.session import use_utc


def signed_lines(topic: DataFrame) -> DataFrame:
    """Order lines with a customer, product, date and readable quantity, its sign kept; retried copies count once.

    Copies are told by a digest of the payload, so that no payload is shuffled.
    """
    lines = M.parse_orders(topic, keep=("value",)).select(
        "Invoice", "CustomerID", "StockCode", M.invoice_time(F.col("InvoiceDate")).alias("date"),
        parse_decimal(F.col("Quantity")).alias("quantity"), F.unhex(F.sha2("value", 256)).alias("copy"))
    usable = lines.where(
        F.col("Invoice").isNotNull() & F.col("StockCode").isNotNull() & (F.col("CustomerID") != "")
        & F.col("date").isNotNull() & F.col("quantity").isNotNull())
    return usable.distinct().drop("copy")


def refund_matches(spark: SparkSession, base: str) -> DataFrame:
    """Every refunded product of an invoice with the sale that it most likely reverses.

    That is the customer's latest sale of the product not after the refund; of
    sales at the same time, the one with the greatest invoice number. Refunds without one keep NULLs.
    """
    use_utc(spark)
    lines = signed_lines(spread(read_table(spark, base, "order_topic")))
    refund = cancelled_flag(F.col("Invoice")) == "1"
    moved = lines.where(F.when(refund, F.col("quantity") < 0).otherwise(F.col("quantity") > 0)).groupBy("CustomerID", "StockCode", "Invoice").agg(
        F.min("date").alias("date"), F.abs(F.sum("quantity")).cast("double").alias("units"))
    matched = latest_before(moved.where(refund), moved.where(~refund), ["CustomerID", "StockCode"], "date", "Invoice")
    return matched.select(
        "Invoice", "CustomerID", "StockCode", F.col("date").alias("refund_date"), F.col("units").alias("refund_units"),
        F.col("fact.Invoice").alias("sale_invoice"), F.col("fact.date").alias("sale_date"), F.col("fact.units").alias("sale_units"))


def customer_sales(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed sale lines with a date and a customer who is named."""
    lines = cleanse_orders(M.parse_orders(spread(read_table(spark, base, "order_topic")), keep=()), keep=())
    return lines.where((F.col("Cancelled") == "0") & F.col("InvoiceDate").isNotNull() & (F.col("CustomerID") != ""))


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in later months, and for how much.

    Lines are added up once per customer and month; everything else follows from that table.
    """
    use_utc(spark)
    active = customer_sales(spark, base).groupBy("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).agg(
        F.sum("total_dec").alias("spent"))
    # A customer has one row per month at most, so each group stays small.
    months = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"), F.collect_list(F.struct("month", "spent")).alias("months"))
    per_month = months.select("cohort", F.inline("months")).groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("revenue"))
    # In their first month, all customers of a cohort are there.
    first = per_month.where(F.col("month") == F.col("cohort")).select("cohort", F.col("customers").alias("cohort_size"))
    return per_month.join(first, "cohort").select(
        "cohort", "month", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def last_invoices(sales: DataFrame) -> DataFrame:
    """``CustomerID, Invoice``: the last invoice of every customer with more than one."""
    times = sales.groupBy("CustomerID", "Invoice").agg(F.min("InvoiceDate").alias("time"))
    return times.groupBy("CustomerID").agg(
        F.max(F.struct("time", "Invoice")).alias("last"), F.count("*").alias("invoices"),
    ).where("invoices > 1").select("CustomerID", "last.Invoice")


def product_recommendations(spark: SparkSession, base: str, count: int = 10) -> DataFrame:
    """Products to offer each customer, best first, learned from all purchases but each customer's last invoice.

    The last invoice of customers with several is left out, so that offers can be judged by it.
    """
    use_utc(spark)
    sales = customer_sales(spark, base).where(F.col("Invoice").isNotNull() & F.col("StockCode").isNotNull()) \
        .select("CustomerID", "Invoice", "StockCode", "InvoiceDate")
    learned = sales.join(last_invoices(sales), ["CustomerID", "Invoice"], "left_anti")
    return offer_products(learned, "CustomerID", "StockCode", count)
