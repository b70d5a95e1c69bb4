"""Streaming jobs over live posts: the captured feed as a table of current posts, and alerts on negative hours.

Both keep a changelog, one idempotent folder per micro-batch, whose latest row
per key is the current table (see :mod:`pulsewire.sinks.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewire.functions import messages as M
from pulsewire.functions import text as X
from pulsewire.functions.sentiment import load_lexicon, token_scorer
from pulsewire.sinks.tables import latest_per_key, read_batches
from pulsewire.streaming.jobs import EVERY, start_keyed_aggregate

LIVE_POSTS = "chain_id string, id string, created_at timestamp, text string, polarity double, listed boolean"
HOUR_COUNTS = "airline string, hour_number bigint, posts bigint, negative bigint, negative_before bigint"

#: Hours before an hour whose negative posts it is compared with.
BASELINE_HOURS = 24


def current_versions(lines: DataFrame) -> DataFrame:
    """One row per edit chain of a feed (a stream or a table): ``chain_id`` and the fields of its current version.

    That is the version with the greatest id; of lines with the same id, the one
    received last, then the smallest in binary order. An id counts only if it is a 64-bit integer in
    digits. A post without an edit history is a chain of its own. Streaming state holds one line per chain.
    """
    versions = M.parse_feed(lines, keep=("received_at", "line")).where(F.col("id").rlike(r"^[0-9]+\z"))
    number = F.col("id").try_cast("bigint")
    ranked = versions.where(number.isNotNull()).select(
        F.coalesce(F.get("edit_ids", F.lit(0)), "id").alias("chain_id"),
        F.struct((-number).alias("older"), (-F.unix_micros("received_at")).alias("earlier"), "line").alias("version"))
    current = ranked.groupBy("chain_id").agg(F.min("version").alias("version"))
    return M.parse_feed(current.select("chain_id", "version.line"), keep=("chain_id",))


def start_live_feed_job(spark: SparkSession, lines: DataFrame, lexicon: DataFrame, changelog: str, checkpoint: str, *,
                        lang: str = "en", every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """Keep scored posts in language ``lang`` current while they are edited.

    Every micro-batch writes the new version of each post that it touched. An edit replaces the
    stored post; one into another language takes it off the list, without its text.
    Replayed lines change nothing.
    """
    score = token_scorer(load_lexicon(lexicon))
    listed = F.coalesce(F.col("lang") == lang, F.lit(False))
    fields = [F.when(listed, F.col(c)).alias(c) for c in ("id", "created_at", "text")]
    posts = current_versions(lines).select("chain_id", *fields, listed.alias("listed"))
    scored = posts.select("chain_id", "id", "created_at", "text", score(X.clean_tokens(F.col("text"))).alias("polarity"), "listed")
    return start_keyed_aggregate(scored, changelog, checkpoint, every=every, available_now=available_now)


def live_posts(spark: SparkSession, changelog: str) -> DataFrame:
    """The current table of the live-feed job: ``chain_id, id, created_at, text, polarity``."""
    values = ["id", "created_at", "text", "polarity", "listed"]
    return latest_per_key(read_batches(spark, changelog, M.schema_of(LIVE_POSTS)), ["chain_id"], values).where("listed").drop("listed")


def hourly_negatives(scored: DataFrame) -> DataFrame:
    """Posts, negative posts, and negative posts of the 24 hours before, per carrier and UTC hour.

    A negative post counts in its own hour and as history in each of the next 24,
    so it corrects all of them whenever it arrives, with a single aggregate. Hours that only
    have a history have no posts yet. Hours are numbered from 1970.
    """
    negative = F.coalesce(F.col("polarity_d") < 0, F.lit(False))
    hour = F.floor(F.unix_seconds("tweet_created") / 3600)
    touched = scored.where(F.col("tweet_created").isNotNull()).select(
        "airline", hour.alias("hour"), negative.alias("is_negative"),
        F.explode(F.sequence(F.lit(0), F.when(negative, BASELINE_HOURS).otherwise(0))).alias("later"))
    own = F.col("later") == 0
    return touched.groupBy("airline", (F.col("hour") + F.col("later")).alias("hour_number")).agg(
        F.count_if(own).alias("posts"), F.count_if(own & F.col("is_negative")).alias("negative"), F.count_if(~own).alias("negative_before"))


def negative_alerts(counts: DataFrame, least: int = 5, times: int = 3) -> DataFrame:
    """Hours with posts, and whether to alert: ``least`` negative posts, and more than ``times`` the hourly mean of the day before."""
    many = (F.col("negative") >= least) & (F.col("negative") * BASELINE_HOURS > F.col("negative_before") * times)
    return counts.where("posts > 0").select(
        "airline", F.timestamp_seconds(F.col("hour_number") * 3600).alias("hour"), "posts", "negative",
        (F.col("negative_before") / BASELINE_HOURS).alias("baseline"), many.alias("alert"))


def current_alerts(spark: SparkSession, changelog: str) -> DataFrame:
    """The current alert table over the changelog of :func:`hourly_negatives`."""
    counts = read_batches(spark, changelog, M.schema_of(HOUR_COUNTS))
    return negative_alerts(latest_per_key(counts, ["airline", "hour_number"], ["posts", "negative", "negative_before"]))
