"""Topic sources: a Kafka topic, or a folder of message files shaped like Kafka rows.

Both give the broker's columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), so every job reads either one.
A folder topic holds Parquet files with those columns; new files are new
messages, which lets the jobs run on a shared file system where no broker is
reachable and replay a landed topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulsewire.catalog import read_table, table_path
from pulsewire.functions.messages import TOPIC_SCHEMA
from pulsewire.session import is_folder


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages live.

    ``servers`` set: a Kafka topic named ``name``. Otherwise ``folder`` holds
    message files, optionally narrowed by the file-name ``glob``.
    ``starting_offsets`` is ``latest`` (only messages that arrive after the
    first start, as a live job wants) or ``earliest``; a restarted query always
    resumes from its checkpoint instead. A backlog is worked off in micro-batches
    of at most ``max_bytes_per_trigger`` (folder; ``max_files_per_trigger``
    replaces it) or ``max_offsets_per_trigger`` (Kafka), which delays messages
    and drops none. ``min_partitions`` spreads each micro-batch over at least
    that many tasks: Kafka splits offset ranges itself, a folder topic is
    repartitioned round-robin, so set it there only for topics of few files.
    """

    name: str
    servers: str | None = None
    folder: str | None = None
    glob: str | None = None
    starting_offsets: str = "latest"
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = 64 << 30
    max_offsets_per_trigger: int = 100_000_000
    kafka_options: tuple[tuple[str, str], ...] = ()
    min_partitions: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.servers:
            r = (spark.readStream.format("kafka")
                 .option("kafka.bootstrap.servers", self.servers)
                 .option("subscribe", self.name)
                 .option("startingOffsets", self.starting_offsets)
                 .option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger)))
            if self.min_partitions:
                r = r.option("minPartitions", str(self.min_partitions))
            for k, v in self.kafka_options:
                r = r.option(k, v)
            return r.load()
        r = spark.readStream.schema(TOPIC_SCHEMA)
        if self.glob:
            r = r.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        else:
            r = r.option("maxBytesPerTrigger", str(self.max_bytes_per_trigger))
        stream = r.parquet(self.folder)
        return stream.repartition(self.min_partitions) if self.min_partitions else stream

    def read_batch(self, spark: SparkSession) -> DataFrame:
        if self.servers:
            r = (spark.read.format("kafka")
                 .option("kafka.bootstrap.servers", self.servers)
                 .option("subscribe", self.name)
                 .option("startingOffsets", "earliest"))
            for k, v in self.kafka_options:
                r = r.option(k, v)
            return r.load()
        r = spark.read.schema(TOPIC_SCHEMA)
        if self.glob:
            r = r.option("pathGlobFilter", self.glob)
        return r.parquet(self.folder)

    @property
    def from_latest(self) -> bool:
        return self.starting_offsets == "latest"


def table_topic(spark: SparkSession, tables_dir: str, table: str, name: str) -> Topic:
    """One message table in ``tables_dir``, a file or a folder of files, as a topic read from the start.

    A table that fills fewer tasks than there are cores is spread over all cores;
    a larger one is read as it lies, without a shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    few = read_table(spark, tables_dir, table).rdd.getNumPartitions() < cores
    path = table_path(tables_dir, table)
    # A stream reads folders, so a single file is picked by its name.
    place = {"folder": path} if is_folder(spark, path) else {"folder": tables_dir, "glob": f"{table}.parquet"}
    return Topic(name=name, **place, starting_offsets="earliest", min_partitions=cores if few else None)
