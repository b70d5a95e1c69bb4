"""Streams fed in pieces, with restarts and replayed batches, and topics with several publishers. All rows are made up."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.session import run_folder
from pulsewire.sinks.topics import publish
from pulsewire.sources.topics import Topic
from pulsewire.streaming import jobs as J
from pulsewire.streaming import live

LEXICON = [("good", "word", 70, None), ("bad", "word", -70, None)]
POSTS = "tweet_created timestamp, airline string, polarity_d double"


def envelope(post: int, lang: str = "en", text: str = "good", chain: int | None = None) -> str:
    data = {"id": str(post), "lang": lang, "text": text, "created_at": "2026-02-01T10:00:00.000Z"}
    if chain is not None:
        data["edit_history_tweet_ids"] = [str(chain), str(post)]
    return json.dumps({"data": data})


def take_back_last_commit(checkpoint: str) -> None:
    """As if the job had stopped after writing its last batch, but before noting that down."""
    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")


@pytest.mark.parametrize("order", [0, 1, 2])
def test_edits_replace_and_remove_posts_in_any_order_and_after_restarts(spark, tmp_path, order):
    lines = [
        (1, envelope(1)), (2, envelope(2, text="bad")), (3, envelope(10, text="good bad", chain=1)), (4, envelope(11, "de", "gut", chain=2)),
        (5, envelope(3, "de")), (6, envelope(12, text="bad", chain=3)), (7, envelope(1)), (8, ""), (9, "junk"), (10, envelope(4, "EN")),
        (11, envelope(5).replace('"5"', '"5x"')), (12, envelope(6, text="first")), (13, envelope(6, text="last")), (13, envelope(6, text="later")),
        (14, envelope(99999999999999999999)), (15, envelope(7).replace('"text": "good"', '"text": null')),
    ]
    random.Random(order).shuffle(lines)
    schema = "seconds long, line string"
    lexicon = spark.createDataFrame(LEXICON, "word string, kind string, score int, intensity int")
    for piece in range(4):
        rows = spark.createDataFrame(lines[piece::4], schema).select(F.timestamp_seconds("seconds").alias("received_at"), "line")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/in")
        live.start_live_feed_job(spark, stream, lexicon, f"{tmp_path}/posts", f"{tmp_path}/cp", available_now=True).awaitTermination()
        if piece == 2:
            take_back_last_commit(f"{tmp_path}/cp")
    found = {r.chain_id: (r.id, r.text, r.polarity) for r in live.live_posts(spark, f"{tmp_path}/posts").collect()}
    assert found == {"1": ("10", "good bad", 0.0), "3": ("12", "bad", -0.7), "6": ("6", "last", 0.0), "7": ("7", None, None)}


def test_a_late_post_corrects_every_hour_it_bears_on(spark, tmp_path):
    hour = 3_600
    on_time = [(30 * hour + i, "a", -0.5) for i in range(5)] + [(30 * hour, None, -0.5), (31 * hour, "a", 0.5), (55 * hour, "a", None), (None, "a", -1.0)]
    late = [(6 * hour, "a", -0.1), (5 * hour, "a", -0.1)] + [(29 * hour, "a", -0.1)] * 39
    alerts = []
    for piece, rows in enumerate((on_time, late[:41 - 1], late[41 - 1:])):
        df = spark.createDataFrame(rows, "s long, airline string, polarity_d double").select(F.timestamp_seconds("s").alias("tweet_created"), "airline", "polarity_d")
        df.write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(M.schema_of(POSTS)).parquet(f"{tmp_path}/in")
        J.start_keyed_aggregate(live.hourly_negatives(stream), f"{tmp_path}/hours", f"{tmp_path}/cp", available_now=True).awaitTermination()
        found = {(r.airline, int(r.hour.timestamp()) // hour): (r.posts, r.negative, r.baseline * 24, r.alert)
                 for r in live.current_alerts(spark, f"{tmp_path}/hours").withColumn("hour", F.col("hour")).collect()}
        alerts.append(found["a", 30])
    # 5 negative posts against a mean of 39/24 alert; against 40/24, three times the mean is exactly 5.
    assert alerts == [(5, 5, 0.0, True), (5, 5, 39.0, True), (5, 5, 40.0, False)]
    assert found["a", 31] == (1, 0, 44.0, False) and found["a", 55] == (1, 0, 0.0, False) and found[None, 30] == (1, 1, 0.0, False)
    assert found["a", 6] == (1, 1, 1.0, False) and set(found) == {("a", h) for h in (5, 6, 29, 30, 31, 55)} | {(None, 30)}


def test_publishers_share_a_topic_and_every_message_has_its_own_place(spark):
    topic = Topic(name="posts", folder=f"{run_folder(spark, 'publishers')}/topic/*", starting_offsets="earliest")
    for go in range(2):
        for publisher in range(3):
            messages = spark.range(10).select(F.concat_ws("-", F.lit(go), F.lit(publisher), "id").cast("binary").alias("value"))
            publish(messages.repartition(3), topic, publisher=publisher)
    rows = topic.read_batch(spark)
    assert rows.count() == rows.select("partition", "offset").distinct().count() == rows.select("value").distinct().count() == 60


def test_kafka_is_asked_for_the_topic_with_all_options(spark, monkeypatch):
    class Recorder:
        """Stands for a Spark reader or writer, and keeps what it is told."""

        def __init__(self):
            self.told = {}

        def format(self, name):
            self.told["format"] = name
            return self

        def option(self, key, value):
            self.told[key] = value
            return self

        def load(self):
            return self.told

        save = load

    class Session:
        readStream = property(lambda self: Recorder())
        read = property(lambda self: Recorder())

    topic = Topic("posts", servers="broker:9092", min_partitions=12, kafka_options=(("kafka.security.protocol", "SSL"),))
    asked = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "posts", "kafka.security.protocol": "SSL"}
    assert topic.read_stream(Session()) == asked | {"startingOffsets": "latest", "maxOffsetsPerTrigger": "100000000", "minPartitions": "12"}
    assert topic.read_batch(Session()) == asked | {"startingOffsets": "earliest"}

    writer = Recorder()
    messages = spark.createDataFrame([(b"m",)], "value binary")
    monkeypatch.setattr(type(messages), "write", property(lambda self: writer.told.update(columns=self.columns) or writer))
    publish(messages, topic)
    assert writer.told == {"columns": ["key", "value"], "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "posts",
                           "kafka.security.protocol": "SSL"}


def test_a_timed_stream_goes_on_until_it_is_stopped(spark):
    run = run_folder(spark, "timed")
    topic = Topic(name="posts", folder=f"{run}/topic", starting_offsets="earliest")
    lexicon = read_table(spark, data_dir("sf0.001"), "lexicon")

    def send(text: str) -> None:
        publish(spark.createDataFrame([(json.dumps({"text": text, "time": 5}).encode(),)], "value binary"), topic)

    send("one")
    job = J.start_sentiment_job(spark, topic, lexicon, f"{run}/scored", f"{run}/cp", console=False, every="1 second")
    try:
        job.processAllAvailable()
        send("two")
        job.processAllAvailable()
        assert job.isActive and job.lastProgress["sources"]
    finally:
        job.stop()
    assert sorted(r[1] for r in rows_of_spark(spark.read.parquet(f"{run}/scored"))) == ["one", "two"]
