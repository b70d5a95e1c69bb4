"""Structured Streaming jobs.

Every job reads a :class:`~pulsewire.sources.topics.Topic` (Kafka or a folder
of message files), applies the same column functions as the batch jobs and
writes through ``foreachBatch`` sinks that are idempotent per batch id, so a
restart from the checkpoint neither loses nor repeats rows. Jobs return the
started :class:`StreamingQuery`; ``available_now=True`` processes what is
there and stops (backfills, tests), otherwise micro-batches run on a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsewire.functions import messages as M
from pulsewire.functions import text as X
from pulsewire.functions.orders import INVOICE_KEYS, cleanse_orders
from pulsewire.functions.sentiment import load_lexicon, token_scorer
from pulsewire.sinks.console import show_batch
from pulsewire.sinks.jdbc import append_rows, upsert_rows
from pulsewire.sinks.tables import write_batch
from pulsewire.session import path_exists
from pulsewire.sources.topics import Topic

# Micro-batch interval of the post and invoice jobs, and of the invoice console view.
EVERY = "5 seconds"
CONSOLE_EVERY = "2 seconds"

SCORED_SCHEMA = T.StructType([
    T.StructField("tweet_created", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("polarity", T.FloatType()),
])

INVOICE_SCHEMA = T.StructType(
    [T.StructField("Invoice", T.StringType()), T.StructField("InvoiceDate", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ("CustomerID", "Country", "Cancelled")]
    + [T.StructField("total_amount", T.DoubleType())]
)


def _start(writer, checkpoint: str, every: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def apply_to_topic(spark: SparkSession, source: Topic, checkpoint: str,
                   plan: Callable[[DataFrame], DataFrame], mode: str = "append") -> DataFrame:
    """``plan`` over the topic as a stream, from the latest offsets if the topic asks for them.

    Kafka starts there by itself. A file source has no such option, so on a new
    checkpoint the plan first runs over the files that are there with none of
    their rows: they count as seen, and a stateful plan finds its empty state.
    """
    stream = source.read_stream(spark)
    if source.from_latest and not source.servers and not path_exists(spark, f"{checkpoint}/offsets"):
        first = plan(stream.where(F.lit(False))).writeStream.outputMode(mode).foreachBatch(
            lambda batch, batch_id: batch.write.format("noop").mode("overwrite").save())
        _start(first, checkpoint, EVERY, available_now=True).awaitTermination()
    return plan(stream)


# ------------------------------------------------------------------ posts


def scored_posts(messages: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Post messages parsed and scored: ``tweet_created``, raw ``text``, ``polarity`` as float.

    The lexicon is loaded once, when the job is defined, and travels with the scorer.
    """
    scorer = token_scorer(load_lexicon(lexicon))
    parsed = M.parse_posts(messages, keep=keep)
    return parsed.select(*keep, "tweet_created", "text", "airline",
                         scorer(X.clean_tokens(F.col("text"))).alias("polarity_d"))


def _stored(df: DataFrame) -> DataFrame:
    return df.select("tweet_created", "text", F.col("polarity_d").cast("float").alias("polarity"))


def start_sentiment_job(spark: SparkSession, source: Topic, lexicon: DataFrame, table: str,
                        checkpoint: str, *, console: bool = True, truncate: bool = True,
                        console_table: str | None = None, jdbc: dict | None = None,
                        every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """The post job: score every message and append it to the scored-posts table.

    One query feeds every sink: each micro-batch is computed once, persisted,
    written to ``table`` (Parquet, one idempotent folder per batch), shown on the
    console, optionally captured to ``console_table`` and appended to a JDBC
    table (``jdbc`` = ``{"url", "table", "properties"}``), which Spark creates
    if absent with the dialect's types for timestamp, text and 32-bit float
    (``TIMESTAMP``, ``TEXT`` or ``CLOB``, ``REAL``) and no key. A failing sink fails
    the batch and so stops the whole job.
    """
    scored = apply_to_topic(spark, source, checkpoint, lambda posts: _stored(scored_posts(posts, lexicon)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, table, batch_id)
            if console_table:
                write_batch(batch, console_table, batch_id)
            if jdbc:
                append_rows(batch, jdbc["url"], jdbc["table"], jdbc.get("properties"))
            if console:
                show_batch(batch, batch_id, truncate=truncate)
        finally:
            batch.unpersist()

    w = scored.writeStream.outputMode("append").foreachBatch(sink)
    return _start(w, checkpoint, every, available_now)


def start_csv_sink(spark: SparkSession, source: Topic, lexicon: DataFrame, folder: str,
                   checkpoint: str, *, every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """Scored posts appended to a checkpointed CSV folder (with header, UTC instants with offset)."""
    scored = apply_to_topic(spark, source, checkpoint, lambda posts: _stored(scored_posts(posts, lexicon)))
    w = (scored.writeStream.format("csv").outputMode("append").option("path", folder)
         .options(**CSV_OPTIONS))
    return _start(w, checkpoint, every, available_now)


# CSV layout that round-trips text exactly: quoted fields may hold commas,
# quotes, line feeds and carriage returns; NULL is a word between control
# characters, so "" stays an empty text; blanks around text are kept; times carry their UTC offset.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\u0001null\u0001",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written with :data:`CSV_OPTIONS`."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(folder)


def compact_csv(spark: SparkSession, src: str, dst: str, schema: T.StructType, files: int = 1) -> None:
    """Rewrite the CSV folder ``src`` as ``files`` part files in ``dst``."""
    read_csv_folder(spark, src, schema).repartition(files).write.options(**CSV_OPTIONS).csv(dst)


# ------------------------------------------------------------------ orders


def invoice_lines(stream: DataFrame) -> DataFrame:
    """Cleansed order lines from a stream of order messages."""
    return cleanse_orders(M.parse_orders(stream, keep=()), keep=())


def running_invoice_totals(lines: DataFrame) -> DataFrame:
    """Running exact total per invoice key (state grows with the number of invoices)."""
    return lines.groupBy(*INVOICE_KEYS).agg(F.sum("total_dec").alias("total_dec"))


def start_invoice_job(spark: SparkSession, source: Topic, changelog: str, checkpoint: str, *,
                      console: bool = False, watermark: str | None = None,
                      jdbc: dict | None = None, every: str = EVERY,
                      available_now: bool = False) -> StreamingQuery:
    """The invoice job: a running total per invoice, emitted in update mode.

    Each micro-batch emits the new total of every key it touched; the rows are
    appended to ``changelog`` tagged with the batch number (idempotently, one
    folder per batch), and the current totals are the latest row per key
    (:func:`pulsewire.sinks.tables.latest_per_key`). Offsets and aggregation
    state live in the checkpoint, so a restart resumes where it stopped.

    With ``jdbc`` (``{"url", "table", "properties"}``) every batch is also
    upserted by the five-column key into that relational table, which then
    holds the current totals.

    With ``watermark`` (e.g. ``"2 days"``) on ``InvoiceDate``, state of invoices
    older than the bound is evicted and later lines for them are dropped; lines
    with no date have no place there (see :func:`start_undated_lines`).
    """
    def running(messages: DataFrame) -> DataFrame:
        lines = invoice_lines(messages)
        if watermark:
            lines = lines.where(F.col("InvoiceDate").isNotNull()).withWatermark("InvoiceDate", watermark)
        return running_invoice_totals(lines)

    totals = apply_to_topic(spark, source, checkpoint, running, "update")

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*INVOICE_KEYS, F.col("total_dec").cast("double").alias("total_amount"))
        out.persist()
        try:
            write_batch(out, changelog, batch_id)
            if jdbc:
                upsert_rows(out, jdbc["url"], jdbc["table"], list(INVOICE_KEYS), jdbc.get("properties"))
            if console:
                show_batch(out, batch_id, truncate=False)
        finally:
            out.unpersist()

    return _start(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every, available_now)


def start_undated_lines(spark: SparkSession, source: Topic, table: str, checkpoint: str, *,
                        every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """Order lines without an invoice date, appended to ``table``; a job with a watermark leaves them out."""
    undated = apply_to_topic(spark, source, checkpoint,
                             lambda messages: invoice_lines(messages).where(F.col("InvoiceDate").isNull()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return _start(undated.writeStream.foreachBatch(sink), checkpoint, every, available_now)


def start_invoice_console(spark: SparkSession, changelog: str, checkpoint: str, *,
                          every: str = CONSOLE_EVERY, available_now: bool = False) -> StreamingQuery:
    """A console view of the invoice changelog, full width, every ``every``.

    It streams the changelog folder the invoice job appends to, so the running
    totals are aggregated once, by the invoice job, and never again for the view.
    """
    schema = T.StructType(list(INVOICE_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    updates = spark.readStream.schema(schema).parquet(changelog)
    w = updates.writeStream.outputMode("append").format("console").option("truncate", "false")
    return _start(w, checkpoint, every, available_now)


# ------------------------------------------------------------------ generic keyed aggregates


def start_keyed_aggregate(aggregated: DataFrame, changelog: str, checkpoint: str, *,
                          every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an idempotent changelog table.

    The current result is the latest changelog row of each key.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changelog, batch_id)

    return _start(aggregated.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every, available_now)


def start_append_aggregate(aggregated: DataFrame, table: str, checkpoint: str, *,
                           every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """Run a watermarked aggregate in append mode: each group is written once, when final."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return _start(aggregated.writeStream.outputMode("append").foreachBatch(sink), checkpoint, every, available_now)


def hashtag_window_counts(posts: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Hashtag counts per sliding window of post time (no lateness bound)."""
    tags = posts.where(F.col("tweet_created").isNotNull() & F.col("text").isNotNull()).select(
        "tweet_created", F.explode(X.hashtags(F.col("text"))).alias("hashtag"))
    return tags.groupBy(F.window("tweet_created", size, slide).alias("w"), "hashtag").agg(
        F.count("*").alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "count")


def hourly_polarity_windows(scored: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly polarity windows that close once the watermark passes them (append mode)."""
    s = scored.where(F.col("tweet_created").isNotNull()).withWatermark("tweet_created", lateness)
    return s.groupBy(F.window("tweet_created", "1 hour").alias("w")).agg(
        F.count("*").alias("posts"), F.count("polarity_d").alias("scored"),
        F.avg("polarity_d").alias("mean_polarity"),
        F.count_if(F.col("polarity_d") < 0).alias("negative"),
    ).select(F.col("w.start").alias("hour"), F.col("w.end").alias("hour_end"),
             "posts", "scored", "mean_polarity", "negative")


def airline_polarity(scored: DataFrame) -> DataFrame:
    """Running post count, scored count and mean polarity per carrier."""
    return scored.groupBy("airline").agg(
        F.count("*").alias("posts"), F.count("polarity_d").alias("scored"),
        F.avg("polarity_d").alias("mean_polarity"))


def payload_copies(messages: DataFrame) -> DataFrame:
    """Per distinct payload: number of copies and first broker timestamp."""
    return messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count("*").alias("copies"), F.min("timestamp").alias("first_timestamp"))


# ------------------------------------------------------------------ landing


def start_landing(spark: SparkSession, sources: list[Topic], folder: str, checkpoint: str, *,
                  every: str = EVERY, available_now: bool = False) -> StreamingQuery:
    """Land raw topics as Parquet partitioned by topic and UTC day of the broker timestamp.

    The file sink commits each batch's files to its metadata log, so readers of
    ``folder`` see every message exactly once, across restarts. Either all or none of the
    folder topics among the sources start at the latest offsets.
    """
    def start(keep: F.Column, once: bool) -> StreamingQuery:
        streams = [s.read_stream(spark).select("topic", "partition", "offset", "timestamp", "value") for s in sources]
        rows = reduce(DataFrame.unionByName, streams).where(keep).withColumn("day", F.to_date("timestamp"))
        w = rows.writeStream.format("parquet").outputMode("append").option("path", folder).partitionBy("topic", "day")
        return _start(w, checkpoint, every, once)

    latest = {s.from_latest for s in sources if not s.servers}
    if len(latest) > 1:
        raise ValueError("folder topics that land together start all at the latest offsets, or none")
    if latest == {True} and not path_exists(spark, f"{checkpoint}/offsets"):
        start(F.lit(False), once=True).awaitTermination()  # what is there counts as seen
    return start(F.lit(True), available_now)
