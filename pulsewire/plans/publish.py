"""Publishing jobs: the post archive and the captured feed turned into topic messages.

Each function publishes to a folder topic in a fresh run folder (the same call
publishes to Kafka when given a Kafka topic) and returns the published
messages read back and decoded, one column per JSON member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.plans.feed import normalise_feed
from pulsewire.session import run_folder, use_utc
from pulsewire.sinks.topics import publish
from pulsewire.sources.files import read_csv_strings
from pulsewire.sources.topics import Topic


def archive_messages(archive: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per archive row with its fifteen string fields (``""`` kept)."""
    return archive.select(M.to_json_value(*M.POST_FIELDS).alias("value"))


def live_messages(lines: DataFrame) -> DataFrame:
    """One ``{"time", "text"}`` JSON message per English feed envelope."""
    return normalise_feed(lines).select(M.to_json_value("time", "text").alias("value"))


def _published(spark: SparkSession, name: str, messages: DataFrame, topic: Topic | None) -> DataFrame:
    if topic is None:
        topic = Topic(name=name, folder=f"{run_folder(spark, name)}/topic")
    publish(messages, topic)
    return topic.read_batch(spark)


def archive_to_topic(spark: SparkSession, base: str, topic: Topic | None = None) -> DataFrame:
    """Publish every archived post row to the posts topic; returns the decoded messages."""
    msgs = archive_messages(read_table(spark, base, "post_archive"))
    back = _published(spark, "posts", msgs, topic)
    return back.select(F.from_json(M.decode("value"), M.ARCHIVE_SCHEMA).alias("m")).select("m.*")


def feed_normalise(spark: SparkSession, base: str, topic: Topic | None = None) -> DataFrame:
    """Publish English feed posts as live messages; returns the decoded ``time`` and ``text``."""
    use_utc(spark)
    msgs = live_messages(read_table(spark, base, "feed_capture"))
    back = _published(spark, "posts", msgs, topic)
    return back.select(F.from_json(M.decode("value"), M.LIVE_MESSAGE_SCHEMA).alias("m")).select("m.*")


def publish_csv_archive(spark: SparkSession, csv_path: str, topic: Topic) -> None:
    """Publish an exported post archive (header CSV, every field a string) to ``topic``.

    Quoted fields may span lines; empty fields stay ``""`` in the messages.
    """
    archive = read_csv_strings(spark, csv_path, list(M.POST_FIELDS))
    publish(archive_messages(archive), topic)
