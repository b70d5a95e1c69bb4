"""Jobs over the captured live feed: parsing envelopes and normalising them into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.session import use_utc


def feed_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed post rows from the feed; keep-alives, error objects and junk give no row."""
    use_utc(spark)
    return M.parse_feed(read_table(spark, base, "feed_capture")).drop("edit_ids")


def feed_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes and distinct posts per language tag, exact text."""
    p = M.parse_feed(read_table(spark, base, "feed_capture"))
    return p.groupBy("lang").agg(F.count("*").alias("envelopes"), F.count_distinct("id").alias("posts"))


def feed_edit_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each edited post: one row per edit chain (first edit-history id).

    One aggregate per chain: the row with the greatest id as a 64-bit integer,
    and the number of distinct ids seen.
    """
    p = M.parse_feed(read_table(spark, base, "feed_capture")).where(
        F.col("id").isNotNull() & (F.size("edit_ids") > 0))
    num = F.col("id").try_cast("bigint")
    return p.groupBy(F.col("edit_ids")[0].alias("chain_id")).agg(
        F.max_by(F.struct("id", "text"), F.struct(num.isNotNull(), num)).alias("latest"),
        F.count_distinct("id").alias("versions"),
    ).select("chain_id", "latest.id", "versions", "latest.text")


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose language tag is exactly ``lang`` (case-sensitive; missing tags are dropped)."""
    return posts.where(F.col("lang") == lang)


def ingest_time(clock: F.Column | None = None) -> F.Column:
    """Whole epoch seconds of ``clock`` (rounded down), or of the current time when none is given."""
    return F.unix_seconds(clock if clock is not None else F.current_timestamp())


def normalise_feed(lines: DataFrame) -> DataFrame:
    """English envelopes as live messages: ``time`` (epoch seconds of receipt) and ``text``."""
    p = filter_language(M.parse_feed(lines))
    return p.select(ingest_time(F.col("received_at")).alias("time"), "text")
