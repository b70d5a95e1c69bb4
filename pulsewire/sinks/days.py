"""Scored posts stored by day, of which single days can be scored anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions import text as X
from pulsewire.functions.messages import schema_of
from pulsewire.functions.sentiment import load_lexicon, token_scorer
from pulsewire.session import path_exists

DAYS = "tweet_created timestamp, text string, polarity float, day date"


def store_by_day(scored: DataFrame, table: str) -> None:
    """Write scored posts to ``table`` by the UTC day of their time (NULL for none), replacing the days among them.

    Days are written in files of an even size: a busy day in many, quiet ones together in one task.
    """
    rows = scored.select("tweet_created", "text", "polarity", F.to_date("tweet_created").alias("day"))
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """``day, tweet_created, text, polarity``; a filter on ``day`` reads only those days."""
    return spark.read.schema(schema_of(DAYS)).parquet(table).select("day", "tweet_created", "text", "polarity")


def rescore_days(spark: SparkSession, table: str, lexicon: DataFrame, first: str, last: str, staging: str) -> None:
    """Score the posts of the days ``first`` to ``last`` anew and replace just those days of ``table``.

    Only these days are read. The new rows are first written to the new folder ``staging``; if the run breaks off
    while it replaces days, run it again with the same folder, and it goes on from there.
    """
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        score = token_scorer(load_lexicon(lexicon))
        posts = read_days(spark, table).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        posts.withColumn("polarity", score(X.clean_tokens(F.col("text"))).cast("float")).write.mode("overwrite").parquet(staging)
    store_by_day(spark.read.parquet(staging), table)
