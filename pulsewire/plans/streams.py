"""Streaming jobs run over a tables folder, each returning the table it keeps.

Each public function takes ``(spark, tables_dir)``, runs its job with an
``availableNow`` trigger over the whole topic (read from the folder as a file
stream, the way a landed topic is replayed) into a fresh run folder under the
session's checkpoint folder, and returns that job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.functions.orders import INVOICE_KEYS
from pulsewire.plans.corpus import word_counts_of
from pulsewire.session import run_folder, use_utc
from pulsewire.sinks.jdbc import read_parallel
from pulsewire.sinks.tables import BATCH_COLUMN, latest_per_key, read_batches
from pulsewire.sources.topics import Topic, table_topic
from pulsewire.streaming import jobs as J


def post_source(spark: SparkSession, base: str) -> Topic:
    """The posts topic replayed from its table."""
    return table_topic(spark, base, "post_topic", "posts")


def order_source(spark: SparkSession, base: str) -> Topic:
    """The orders topic replayed from its table."""
    return table_topic(spark, base, "order_topic", "orders")


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon")


def run_sentiment(spark: SparkSession, source: Topic, lexicon: DataFrame, run: str, **kw) -> str:
    """Run the post job to completion over ``source``; return its scored-posts table path."""
    use_utc(spark)
    table = f"{run}/scored_posts"
    J.start_sentiment_job(spark, source, lexicon, table, f"{run}/checkpoint",
                          available_now=True, **kw).awaitTermination()
    return table


def scored_table(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, J.SCORED_SCHEMA).drop(BATCH_COLUMN)


def sentiment_stream(spark: SparkSession, base: str) -> DataFrame:
    """The whole post job: every message of the posts topic scored and appended to the table."""
    run = run_folder(spark, "sentiment")
    table = run_sentiment(spark, post_source(spark, base), _lexicon(spark, base), run)
    return scored_table(spark, table)


def console_preview(spark: SparkSession, base: str) -> DataFrame:
    """Both jobs with their console display, invoice totals at full width; returns the posts that the console received."""
    run = run_folder(spark, "console")
    invoice_changelog_table(spark, base, console=True)
    run_sentiment(spark, post_source(spark, base), _lexicon(spark, base), run, console=True,
                  truncate=True, console_table=f"{run}/console")
    return scored_table(spark, f"{run}/console")


def stream_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """One post stream, two sinks fed from each batch computed once; rows tagged by sink."""
    run = run_folder(spark, "fan_out")
    table = run_sentiment(spark, post_source(spark, base), _lexicon(spark, base), run, console=True,
                          console_table=f"{run}/console")
    t = scored_table(spark, table).select(F.lit("table").alias("sink"), "*")
    c = scored_table(spark, f"{run}/console").select(F.lit("console").alias("sink"), "*")
    return t.unionByName(c)


def embedded_database(run: str) -> str:
    """URL of an in-memory database that only this Spark process can see, for local runs."""
    return f"jdbc:derby:memory:{run.rsplit('/', 1)[-1].replace('-', '_')};create=true"


def scored_posts_db_round_trip(spark: SparkSession, base: str, url: str | None = None,
                               partitions: int = 4) -> DataFrame:
    """Scored posts appended per batch to a relational table, then read back in parallel.

    Without a ``url`` an embedded in-memory Derby database is used, which only
    this Spark process can see (local runs).
    """
    run = run_folder(spark, "jdbc")
    url = url or embedded_database(run)
    jdbc = {"url": url, "table": "scored_posts"}
    run_sentiment(spark, post_source(spark, base), _lexicon(spark, base), run, console=False, jdbc=jdbc)
    back = read_parallel(spark, url, "scored_posts", "tweet_created", partitions)
    return back.select("tweet_created", "text", F.col("polarity").cast("float").alias("polarity"))


def csv_sink_compact(spark: SparkSession, base: str) -> DataFrame:
    """The scored stream written to a checkpointed CSV folder, compacted into one file, read back."""
    use_utc(spark)
    run = run_folder(spark, "csv")
    J.start_csv_sink(spark, post_source(spark, base), _lexicon(spark, base), f"{run}/csv", f"{run}/checkpoint",
                     available_now=True).awaitTermination()
    J.compact_csv(spark, f"{run}/csv", f"{run}/compact", J.SCORED_SCHEMA)
    return J.read_csv_folder(spark, f"{run}/compact", J.SCORED_SCHEMA)


def invoice_changelog_table(spark: SparkSession, base: str, **kw) -> tuple[str, str]:
    use_utc(spark)
    run = run_folder(spark, "invoices")
    changelog = f"{run}/invoice_changelog"
    J.start_invoice_job(spark, order_source(spark, base), changelog, f"{run}/checkpoint",
                        available_now=True, **kw).awaitTermination()
    return run, changelog


def current_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Current invoice totals: the latest changelog row per five-column key."""
    return latest_per_key(read_batches(spark, changelog, J.INVOICE_SCHEMA), list(INVOICE_KEYS),
                          ["total_amount"])


def invoice_table(spark: SparkSession, url: str, partitions: int = 4) -> DataFrame:
    """The relational table of current invoice totals, read in parallel."""
    totals = read_parallel(spark, url, "invoice_totals", "InvoiceDate", partitions)
    return totals.select(*INVOICE_KEYS, "total_amount")


def invoice_totals_stream(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """The whole invoice job over the orders topic; returns the current total of every invoice.

    With a ``url``, the job also upserts the totals into that database, and they are read from there.
    """
    jdbc = {"url": url, "table": "invoice_totals"} if url else None
    run, changelog = invoice_changelog_table(spark, base, jdbc=jdbc)
    J.start_invoice_console(spark, changelog, f"{run}/console-checkpoint", available_now=True).awaitTermination()
    return invoice_table(spark, url) if url else current_totals(spark, changelog)


def invoice_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The appended per-batch changelog of running invoice totals, with batch numbers."""
    _, changelog = invoice_changelog_table(spark, base)
    return read_batches(spark, changelog, J.INVOICE_SCHEMA)


def invoice_totals_watermark(spark: SparkSession, base: str, lateness: str = "2 days") -> DataFrame:
    """Running invoice totals with a lateness bound on the invoice date; undated lines set aside.

    The undated lines land in ``undated`` beside the changelog of the run.
    """
    use_utc(spark)
    run = run_folder(spark, "invoices_bounded")
    changelog = f"{run}/invoice_changelog"
    source = order_source(spark, base)
    started = [
        J.start_invoice_job(spark, source, changelog, f"{run}/checkpoint", watermark=lateness, available_now=True),
        J.start_undated_lines(spark, source, f"{run}/undated", f"{run}/undated-checkpoint", available_now=True),
    ]
    for query in started:
        query.awaitTermination()
    return current_totals(spark, changelog)


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word count over corpus files arriving in a folder, kept current; returns the current counts."""
    run = run_folder(spark, "word_count")
    lines = spark.readStream.schema(read_table(spark, base, "corpus_lines").schema) \
        .option("pathGlobFilter", "corpus_lines.parquet").parquet(base)
    J.start_keyed_aggregate(word_counts_of(lines), f"{run}/changelog", f"{run}/checkpoint",
                            available_now=True).awaitTermination()
    changelog = read_batches(spark, f"{run}/changelog", _schema("word string, count bigint"))
    return latest_per_key(changelog, ["word"], ["count"])


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


def hashtag_windows(spark: SparkSession, base: str) -> DataFrame:
    """Trending hashtags on the posts stream: counts per hour-long window sliding every 15 minutes."""
    use_utc(spark)
    run = run_folder(spark, "hashtags")
    posts = M.parse_posts(post_source(spark, base).read_stream(spark), keep=())
    J.start_keyed_aggregate(J.hashtag_window_counts(posts), f"{run}/changelog", f"{run}/checkpoint",
                            available_now=True).awaitTermination()
    schema = _schema("window_start timestamp, window_end timestamp, hashtag string, count bigint")
    return latest_per_key(read_batches(spark, f"{run}/changelog", schema),
                          ["window_start", "window_end", "hashtag"], ["count"])


def polarity_by_airline_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running post count, scored count and mean polarity per carrier on the posts stream."""
    use_utc(spark)
    run = run_folder(spark, "airline")
    scored = J.scored_posts(post_source(spark, base).read_stream(spark), _lexicon(spark, base))
    J.start_keyed_aggregate(J.airline_polarity(scored), f"{run}/changelog", f"{run}/checkpoint",
                            available_now=True).awaitTermination()
    schema = _schema("airline string, posts bigint, scored bigint, mean_polarity double")
    return latest_per_key(read_batches(spark, f"{run}/changelog", schema), ["airline"],
                          ["posts", "scored", "mean_polarity"])


def hourly_polarity_stream(spark: SparkSession, base: str, lateness: str = "1 hour") -> DataFrame:
    """Hourly polarity windows with a lateness bound, each emitted once when it closes."""
    use_utc(spark)
    run = run_folder(spark, "hourly")
    scored = J.scored_posts(post_source(spark, base).read_stream(spark), _lexicon(spark, base))
    J.start_append_aggregate(J.hourly_polarity_windows(scored, lateness), f"{run}/windows",
                             f"{run}/checkpoint", available_now=True).awaitTermination()
    schema = _schema("hour timestamp, hour_end timestamp, posts bigint, scored bigint, "
                     "mean_polarity double, negative bigint")
    return read_batches(spark, f"{run}/windows", schema).drop(BATCH_COLUMN)


def post_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct payload of the posts stream once, with its copy count and first timestamp."""
    use_utc(spark)
    run = run_folder(spark, "dedup")
    J.start_keyed_aggregate(J.payload_copies(post_source(spark, base).read_stream(spark)), f"{run}/changelog",
                            f"{run}/checkpoint", available_now=True).awaitTermination()
    schema = _schema("value binary, copies bigint, first_timestamp timestamp")
    return latest_per_key(read_batches(spark, f"{run}/changelog", schema), ["value"],
                          ["copies", "first_timestamp"])


def topic_to_landing(spark: SparkSession, base: str) -> DataFrame:
    """Both raw topics landed as Parquet partitioned by topic and day, read back."""
    use_utc(spark)
    run = run_folder(spark, "landing")
    J.start_landing(spark, [post_source(spark, base), order_source(spark, base)], f"{run}/landing",
                    f"{run}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/landing").select(
        "topic", "day", "partition", "offset", "timestamp", "value")


def sentiment_model_score_stream(spark: SparkSession, base: str) -> DataFrame:
    """Train the sentiment classifier, save it, and score the posts stream with the saved model.

    Predictions are appended per batch to a table (post time, raw text, predicted label).
    """
    from pyspark.ml import PipelineModel

    from pulsewire.plans.classifier import predict, split_archive, train_sentiment_model

    use_utc(spark)
    run = run_folder(spark, "model_scores")
    train, _ = split_archive(read_table(spark, base, "post_archive"))
    train_sentiment_model(train, f"{run}/model")
    model = PipelineModel.load(f"{run}/model")
    posts = M.parse_posts(post_source(spark, base).read_stream(spark), keep=()).where(F.col("text").isNotNull())
    scored = predict(model, posts.withColumn("airline_sentiment", F.lit(None).cast("string"))) \
        .select("tweet_created", "text", "predicted")
    J.start_append_aggregate(scored, f"{run}/predictions", f"{run}/checkpoint",
                             available_now=True).awaitTermination()
    schema = _schema("tweet_created timestamp, text string, predicted string")
    return read_batches(spark, f"{run}/predictions", schema).drop(BATCH_COLUMN)
