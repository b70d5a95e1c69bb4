"""Segment reports over bank accounts: the dashboard's KPI row per job segment and its views.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Segments are job values compared as exact text. KPIs are rounded exactly from
integer sums and counts (halves to even), never from rounded doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions.numbers import round_half_even_ratio
from pulsewire.sources.files import read_csv_typed

ACCOUNT_SCHEMA = (
    "age bigint, job string, marital string, education string, credit_default string, balance bigint, housing string, "
    "loan string, contact string, day int, month string, duration bigint, campaign bigint, pdays bigint, previous bigint, poutcome string"
)
# Baseline the dashboard compares against: KPI deltas are value minus this.
KPI_BASELINE = 10


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def segments(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column`` (exact text, NULL included): the segment choices."""
    return df.select(column).distinct()


def filter_segment(df: DataFrame, column: str, value) -> DataFrame:
    """Rows of one segment, by exact equality."""
    return df.where(F.col(column) == value)


def segment_values(spark: SparkSession, base: str) -> DataFrame:
    """The distinct job values offered as segment choices (NULL included)."""
    return segments(_accounts(spark, base), "job")


def scale_columns(df: DataFrame, factors: dict[str, int | float], suffix: str = "_new") -> DataFrame:
    """Add ``<column><suffix>`` = column times its factor for each entry of ``factors``."""
    return df.withColumns({f"{c}{suffix}": F.col(c) * F.lit(f) for c, f in factors.items()})


def segment_rows(spark: SparkSession, base: str, job: str = "management",
                 age_factor: int = 2, balance_factor: int = 3) -> DataFrame:
    """All rows of one segment with age and balance scaled by the given factors."""
    rows = filter_segment(_accounts(spark, base), "job", job)
    return scale_columns(rows, {"age": age_factor, "balance": balance_factor})


def square_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each account's contact campaign count and its square, as 64-bit integers."""
    c = F.col("campaign").cast("bigint")
    return _accounts(spark, base).select(c.alias("campaign"), (c * c).alias("campaign_squared"))


def segment_kpis_of(accounts: DataFrame) -> DataFrame:
    """One KPI row per non-NULL job: means, married count, exact KPI values and deltas."""
    a = accounts.where(F.col("job").isNotNull())
    agg = a.groupBy("job").agg(
        F.count("*").alias("accounts"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_n"),
        F.count_if(F.col("marital") == "married").alias("married_count"),
        F.sum("balance").alias("bal_sum"),
        F.count("balance").alias("bal_n"),
    )
    age_kpi = round_half_even_ratio(F.col("age_sum"), F.col("age_n"))
    bal_cents = round_half_even_ratio(F.col("bal_sum") * 100, F.col("bal_n"))
    per_married = round_half_even_ratio(F.col("bal_sum"), F.col("bal_n") * F.col("married_count"))
    return agg.select(
        "job", "accounts",
        (F.col("age_sum") / F.col("age_n")).alias("mean_age"),
        age_kpi.alias("age_kpi"),
        (age_kpi - KPI_BASELINE).alias("age_delta"),
        "married_count",
        (F.col("married_count") - KPI_BASELINE).alias("married_delta"),
        (F.col("bal_sum") / F.col("bal_n")).alias("mean_balance"),
        (bal_cents / 100.0).alias("balance_kpi"),
        (-100 * per_married).alias("balance_delta"),
    )


def segment_kpi_report(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard report: one KPI row per job segment."""
    return segment_kpis_of(_accounts(spark, base))


def segment_kpi_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same report over a CSV file of accounts with a header; column types are inferred."""
    return segment_kpis_of(read_csv_typed(spark, path))


def load_accounts_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load CSV files of accounts, found by their header names, into the typed table ``<folder>/accounts``.

    The dashboard report over that table goes to ``<folder>/segment_kpis``. Both replace what an earlier load
    left there. Returns the accounts.
    """
    read_csv_typed(spark, path, ACCOUNT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/accounts")
    accounts = spark.read.parquet(f"{folder}/accounts")
    segment_kpis_of(accounts).write.mode("overwrite").parquet(f"{folder}/segment_kpis")
    return accounts


def segment_cube(spark: SparkSession, base: str) -> DataFrame:
    """Counts and means for every combination of job, marital status and education, with subtotals.

    ``grouping`` is the bitmask of rolled-up columns (4 job, 2 marital, 1 education).
    """
    a = _accounts(spark, base)
    return a.cube("job", "marital", "education").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count("*").alias("accounts"),
        F.avg("age").alias("mean_age"),
        F.avg("balance").alias("mean_balance"),
    ).select("grouping", "job", "marital", "education", "accounts", "mean_age", "mean_balance")


def balance_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of balance per job segment."""
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75, 0.9], accuracy)
    return _accounts(spark, base).groupBy("job").agg(F.count("*").alias("accounts"), q.alias("q")).select(
        "job", "accounts", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
