"""Who matters and what to expect: influence of accounts, and a profile of the CSV inputs.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.catalog import read_table
from pulsewire.functions import text as X
from pulsewire.operators.influence import influence


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    """Every account that posts or is mentioned in the archive, with its influence and its mentions either way."""
    posts = read_table(spark, base, "post_archive").select(
        F.translate("name", ascii_uppercase, ascii_lowercase).alias("source"), X.mentions(F.col("text")).alias("targets"))
    mentioned = posts.select("source", F.explode("targets").alias("target")).distinct().persist()
    accounts = posts.select(F.col("source").alias("node")).union(mentioned.select("target")).where("node != ''").distinct()
    links = mentioned.where("source != '' and source != target")
    ranked = influence(links, accounts)
    given = links.groupBy(F.col("source").alias("node")).agg(F.count("*").alias("mentions"))
    taken = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("mentioned_by"))
    return ranked.join(given, "node", "left").join(taken, "node", "left").select(
        F.col("node").alias("account"), "influence", F.coalesce("mentions", F.lit(0)).alias("mentions"), F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"))


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: how many values are missing, blank and different, the extremes and the most frequent.

    Every value is counted once in all columns together; numbers are ordered as numbers, text by its bytes.
    An empty table has its rows too.
    """
    def entry(field: T.StructField):
        number = F.lit(None) if isinstance(field.dataType, T.StringType) else F.col(f"`{field.name}`")
        return F.struct(F.lit(field.name).alias("column_name"), number.cast("decimal(38,9)").alias("number"), F.col(f"`{field.name}`").cast("string").alias("value"))

    spark = table.sparkSession
    counts = table.select(F.inline(F.array(*[entry(f) for f in table.schema]))).groupBy("column_name", "number", "value").agg(F.count("*").alias("rows"))
    there, order = F.col("value").isNotNull(), F.struct("number", "value")

    def rows_where(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    top = F.min(F.when(there, F.struct((-F.col("rows")).alias("less"), "number", "value")))
    found = counts.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), rows_where(~there).alias("nulls"),
        rows_where(F.col("number").isNull() & (F.trim("value") == "")).alias("blanks"), F.count("value").alias("distinct_values"),
        F.min(F.when(there, order)).alias("least"), F.max(F.when(there, order)).alias("greatest"), top.alias("top"))
    columns = spark.createDataFrame([(name, c) for c in table.columns], "table_name string, column_name string")

    def number_of(column) -> F.Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    return columns.join(found, "column_name", "left").select(
        "table_name", "column_name", *[number_of(F.col(c)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
        F.col("least.value").alias("smallest"), F.col("greatest.value").alias("largest"), F.col("top.value").alias("top_value"),
        number_of(-F.col("top.less")).alias("top_count"))


def csv_profile(spark: SparkSession, base: str) -> DataFrame:
    """A profile of every column of the post archive and of the accounts, as they come from CSV files."""
    return profile_columns(read_table(spark, base, "post_archive"), "post_archive").union(
        profile_columns(read_table(spark, base, "accounts"), "accounts"))
