"""Publishing messages to a topic: Kafka, or a folder topic of message files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.messages import TOPIC_SCHEMA
from pulsewire.session import path_exists
from pulsewire.sources.topics import Topic

#: Partition numbers of a folder topic that each publisher has to itself.
PARTITIONS_PER_PUBLISHER = 1 << 20


def publish(messages: DataFrame, topic: Topic, publisher: int = 0) -> None:
    """Publish unkeyed messages (a binary ``value`` column) to ``topic``.

    Kafka assigns partitions and offsets on append. A folder topic gets one
    Parquet file per task with the broker's columns; ``partition`` is the
    writing task, and ``offset`` counts its rows on from the largest offset that
    the folder holds. Several publishers share a topic whose folder ends in ``/*``: each
    has its own number, folder and partitions, so they may write at the same time, and no two
    messages get the same partition and offset. One of the same number writes at a time.
    """
    if topic.servers:
        w = (messages.select(F.lit(None).cast("binary").alias("key"), "value").write.format("kafka")
             .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name))
        for k, v in topic.kafka_options:
            w = w.option(k, v)
        w.save()
        return
    spark = messages.sparkSession
    folder = topic.folder.removesuffix("*") + f"publisher-{publisher}" if topic.folder.endswith("/*") else topic.folder
    last = None
    if path_exists(spark, folder):
        last = spark.read.schema(TOPIC_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        (F.spark_partition_id() + publisher * PARTITIONS_PER_PUBLISHER).alias("partition"),
        (row_in_task + F.lit(0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    rows.write.mode("append").parquet(folder)
