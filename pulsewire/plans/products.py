"""What products cost over time, and how many of them will sell next week.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.functions.orders import cleanse_orders
from pulsewire.operators.partitions import spread
from pulsewire.session import use_utc

#: The day that the forecast starts from: the last week of the observed order period.
FORECAST_FROM = "2026-02-22"
#: Past weeks that the forecast learns from.
PAST_WEEKS = 4


def product_sales(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed sale lines with a product and a date."""
    lines = cleanse_orders(M.parse_orders(spread(read_table(spark, base, "order_topic")), keep=()), keep=())
    return lines.where((F.col("Cancelled") == "0") & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Each product's price periods, from the price on most of its lines of each selling day (the lower one of equals).

    A period goes on until the day before a selling day with another price.
    """
    use_utc(spark)
    priced = product_sales(spark, base).where("Price > 0").groupBy("StockCode", F.to_date("InvoiceDate").alias("day"), "Price").agg(F.count("*").alias("lines"))
    # From here on a product has one row per selling day at most.
    daily = priced.groupBy("StockCode", "day").agg(F.min_by("Price", F.struct(-F.col("lines"), "Price")).alias("price"))
    in_time = Window.partitionBy("StockCode").orderBy("day")
    starts = daily.withColumn("previous_price", F.lag("price").over(in_time)).where("previous_price is null or previous_price != price")
    return starts.select("StockCode", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_time), 1).alias("valid_to"), "price", "previous_price")


def weekly_history(daily: DataFrame, today: str, past: int) -> DataFrame:
    """``product, week, sold, last_week, last_month, mean_week`` for the week from ``today`` (0) and ``past`` weeks before it.

    ``sold`` is what sold in that week; the others are weekly means of what sold before it.
    """
    first = daily.agg(F.min("day")).first()[0]
    start = F.date_sub(F.lit(today).cast("date"), F.col("week") * 7)
    ago = F.datediff(start, "day")  # days before the week; 0 and less from its first day on
    weeks = daily.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(past))))
    observed = F.greatest(F.datediff(start, F.lit(first)), F.lit(7)) / 7

    def units(when) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0.0))

    return weeks.groupBy("StockCode", "week").agg(
        units(ago.between(-6, 0)).alias("sold"), units(ago.between(1, 7)).alias("last_week"),
        (units(ago.between(1, 28)) / 4).alias("last_month"), units(ago > 0).alias("before"),
    ).withColumn("mean_week", F.col("before") / observed).drop("before")


def product_demand_forecast(spark: SparkSession, base: str, today: str = FORECAST_FROM) -> DataFrame:
    """Units of each product expected to sell in the seven days from ``today``, learned from sales before it.

    One linear model for all products weighs what sold in the last week, the last four and on average so far. It is
    fitted to how well these told the weeks before ``today``. Without such weeks, the average stands.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    use_utc(spark)
    known = product_sales(spark, base).where((F.col("InvoiceDate") < F.lit(today).cast("timestamp")) & F.col("quantity_dec").isNotNull())
    daily = known.groupBy("StockCode", F.to_date("InvoiceDate").alias("day")).agg(F.sum("quantity_dec").cast("double").alias("units")).persist()
    history = VectorAssembler(inputCols=["last_week", "last_month", "mean_week"], outputCol="features").transform(
        weekly_history(daily, today, PAST_WEEKS))
    past = history.where("week > 0 and mean_week > 0")
    expected = F.col("mean_week")
    coming = history.where("week = 0")
    if not past.isEmpty():
        model = LinearRegression(labelCol="sold", regParam=0.01, elasticNetParam=0.0, fitIntercept=False).fit(past)
        coming, expected = model.transform(coming), F.col("prediction")
    return coming.select("StockCode", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))
