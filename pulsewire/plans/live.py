"""Live posts from the captured feed and the posts topic, kept current as streams.

Each public function takes ``(spark, tables_dir)``, runs its job over the whole
input into a fresh run folder, and returns the table that the job keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table, stream_table
from pulsewire.plans.publish import archive_messages, live_messages
from pulsewire.plans.streams import post_source, scored_table
from pulsewire.session import run_folder, use_utc
from pulsewire.sinks.topics import publish
from pulsewire.sources.topics import Topic
from pulsewire.streaming import jobs as J
from pulsewire.streaming import live


def live_feed_scored(spark: SparkSession, base: str) -> DataFrame:
    """English posts of the live feed with their polarity, each once, in its latest edit."""
    use_utc(spark)
    run = run_folder(spark, "live-feed")
    live.start_live_feed_job(spark, stream_table(spark, base, "feed_capture"), read_table(spark, base, "lexicon"),
                             f"{run}/posts", f"{run}/checkpoint", available_now=True).awaitTermination()
    return live.live_posts(spark, f"{run}/posts")


def negative_spike_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per carrier and hour, with an alert where far more are negative than over the day before."""
    use_utc(spark)
    run = run_folder(spark, "alerts")
    scored = J.scored_posts(post_source(spark, base).read_stream(spark), read_table(spark, base, "lexicon"))
    J.start_keyed_aggregate(live.hourly_negatives(scored), f"{run}/hours", f"{run}/checkpoint", available_now=True).awaitTermination()
    return live.current_alerts(spark, f"{run}/hours")


def posts_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """The whole path: archive and live feed publish to one topic in turns, while the post job scores it into its table."""
    use_utc(spark)
    run = run_folder(spark, "end-to-end")
    topic = Topic(name="posts", folder=f"{run}/topic/*", starting_offsets="earliest")
    producers = [archive_messages(read_table(spark, base, "post_archive")), live_messages(read_table(spark, base, "feed_capture"))]

    def publish_part(part: int) -> None:
        for number, messages in enumerate(producers):
            publish(messages.where(F.pmod(F.xxhash64("value"), F.lit(2)) == part), topic, publisher=number)

    publish_part(0)
    job = J.start_sentiment_job(spark, topic, read_table(spark, base, "lexicon"), f"{run}/scored", f"{run}/checkpoint",
                                console=False, every="1 second")
    try:
        publish_part(1)
        job.processAllAvailable()
    finally:
        job.stop()
    return scored_table(spark, f"{run}/scored")
