"""Batch jobs over posts: the posts topic, the replayed archive and the lexicon.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
The scored-post rows are the same rows the streaming sentiment job appends to
its table, computed here in one batch pass over the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import messages as M
from pulsewire.functions import text as X
from pulsewire.functions.numbers import DECIMAL_PATTERN, parse_integer, round_half_away_ratio
from pulsewire.functions.sentiment import add_polarity, load_lexicon, sentence_scorer
from pulsewire.operators.partitions import spread
from pulsewire.operators.topk import keep_latest, top_k, top_k_per_group
from pulsewire.session import run_folder, use_utc


def _archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_archive")


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon")


def with_polarity(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``polarity`` (double) scored from the cleaned tokens of ``text_col``; raw text kept."""
    return add_polarity(df, lexicon, X.clean_tokens(F.col(text_col)))


# ---------------------------------------------------------------- posts topic


def posts_parse(spark: SparkSession, base: str) -> DataFrame:
    """Decode every post message into its UTC post time and raw text.

    Archived posts carry ``tweet_created`` with an offset; live messages carry
    ``time`` in epoch seconds, used when the post time is absent. Junk gives NULLs.
    """
    use_utc(spark)
    topic = read_table(spark, base, "post_topic")
    return M.parse_posts(topic).select("partition", "offset", "tweet_created", "text")


def scored_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every post message scored: ``tweet_created``, raw ``text``, ``polarity`` (double), ``airline``."""
    use_utc(spark)
    topic = spread(read_table(spark, base, "post_topic").select("value", "partition", "offset"))
    parsed = M.parse_posts(topic, keep=())
    return with_polarity(parsed, _lexicon(spark, base))


def _as_stored(df: DataFrame) -> DataFrame:
    return df.select("tweet_created", "text", F.col("polarity").cast("float").alias("polarity"))


def _scored_top(spark: SparkSession, base: str, n: int, order: list[F.Column]) -> DataFrame:
    # Equal texts have equal polarity, so time and text decide the order and only n posts are scored.
    use_utc(spark)
    topic = spread(read_table(spark, base, "post_topic").select("value"))
    first = top_k(M.parse_posts(topic, keep=()).select("tweet_created", "text"), n, order)
    return top_k(_as_stored(with_polarity(first, _lexicon(spark, base))), n, order)


def polarity_timeline(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest scored posts (NULL times last), which the dashboard plots over time."""
    return _scored_top(spark, base, n, [F.asc_nulls_last("tweet_created"), F.asc_nulls_last("text")])


def latest_scored_posts(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` newest scored posts (NULL times last): the live view of the dashboard."""
    return _scored_top(spark, base, n, [F.desc_nulls_last("tweet_created"), F.asc_nulls_last("text")])


def hourly_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Post count, scored count, mean polarity and negative count per UTC hour of post time."""
    rows = scored_messages(spark, base).where(F.col("tweet_created").isNotNull())
    return (
        rows.groupBy(F.date_trunc("hour", "tweet_created").alias("hour"))
        .agg(F.count("*").alias("posts"), F.count("polarity").alias("scored"),
             F.avg("polarity").alias("mean_polarity"),
             F.count_if(F.col("polarity") < 0).alias("negative"))
    )


def post_message_quarantine(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Check every post message: ``null_value``, ``not_object``, ``no_text``, ``no_time`` or ``ok``.

    Messages that are not ``ok`` go with their raw value and status to the table
    ``checked/usable=false`` under ``folder``, by default a new run folder.
    """
    use_utc(spark)
    folder = folder or run_folder(spark, "post-quarantine")
    topic = spread(read_table(spark, base, "post_topic").select("partition", "offset", "value"))
    messages = post_message_status(topic)
    ok = F.col("status") == "ok"
    messages.withColumn("value", F.when(~ok, F.col("value"))).withColumn("usable", ok) \
        .write.partitionBy("usable").parquet(f"{folder}/checked")
    return spark.read.schema(messages.schema).parquet(f"{folder}/checked").select("partition", "offset", "status")


def post_message_status(topic: DataFrame) -> DataFrame:
    """Topic rows plus a ``status``: the first reason a post message cannot be scored, or ``ok``."""
    payload = M.decode("value")
    # Parsed inside a one-element inline, so that no later expression parses again.
    once = F.struct(M.parse_json(payload, M.POST_MESSAGE_SCHEMA).alias("post_"),
                    M.is_json_object(payload).alias("is_object_"))
    post = F.col("post_")
    status = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("is_object_"), "not_object")
        .when(post["text"].isNull(), "no_text")
        .when(M.post_time(post["tweet_created"], post["time"]).isNull(), "no_time")
        .otherwise("ok")
    )
    return topic.select("*", F.inline(F.array(once))).select(*topic.columns, status.alias("status"))


# ---------------------------------------------------------------- archive text


def text_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned text of every archived post, ready for scoring."""
    a = _archive(spark, base)
    return a.select("tweet_id", "text", X.clean_text(F.col("text")).alias("clean_text"))


def text_clean_steps(spark: SparkSession, base: str) -> DataFrame:
    """Every intermediate value of the cleaner, one column per step, for auditing it."""
    a = _archive(spark, base)
    steps = X.clean_steps(F.col("text"))
    return a.select("tweet_id", "text", *[c.alias(name) for name, c in steps])


def post_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Polarity of every archived post from its cleaned tokens; the raw text is kept."""
    a = spread(_archive(spark, base).select("tweet_id", "text"))
    return with_polarity(a, _lexicon(spark, base)).select("tweet_id", "text", "polarity")


def _sentence_scores(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    sents = X.sentences(F.col("text"))
    toks = F.transform(sents, lambda s: X.simple_tokens(s))
    return df.withColumn("sentences_", sents).withColumn("scores_", sentence_scorer(load_lexicon(lexicon))(toks))


def _exploded_sentences(df: DataFrame) -> DataFrame:
    return df.select("tweet_id", "text", F.posexplode_outer(X.sentences(F.col("text"))).alias("position", "sentence"))


def sentence_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Every sentence of every archived post, split on the raw text and scored."""
    a = spread(_archive(spark, base).select("tweet_id", "text")).where(F.col("text").isNotNull())
    s = _exploded_sentences(a)
    scored = add_polarity(s, _lexicon(spark, base), X.simple_tokens(F.col("sentence")))
    return scored.select("tweet_id", F.col("position").cast("int"), "sentence", "polarity")


def document_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Mean sentence polarity of each distinct post, rounded half away from zero to 0.01.

    Each post's sentences are scored inside its row, without regrouping.
    """
    a = _archive(spark, base).select("tweet_id", "text").dropDuplicates(["tweet_id", "text"])
    lexicon = _lexicon(spark, base)
    s = _sentence_scores(a, lexicon)
    hundredths = F.transform(F.filter("scores_", lambda x: x.isNotNull()),
                             lambda x: F.round(x * 100).cast("bigint"))
    h = F.aggregate(hundredths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    m = F.size(hundredths).cast("bigint")
    n = F.coalesce(F.size("sentences_").cast("bigint"), F.lit(0).cast("bigint"))
    s = s.select("tweet_id", "text", n.alias("sentences"), h.alias("h"),
                 F.coalesce(m, F.lit(0).cast("bigint")).alias("m"))
    return s.select("tweet_id", "text", "sentences", F.col("m").alias("scored_sentences"),
                    (round_half_away_ratio(F.col("h"), F.col("m")) / 100.0).alias("polarity"))


def word_count_clean(spark: SparkSession, base: str) -> DataFrame:
    """How often each cleaned word occurs over all archived posts."""
    a = _archive(spark, base)
    return (
        a.select(F.explode(X.clean_tokens(F.col("text"))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("count"))
    )


def hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Case-insensitive hashtag occurrences and distinct posts carrying each."""
    a = _archive(spark, base)
    return (
        a.select("tweet_id", F.explode(X.hashtags(F.col("text"))).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count("*").alias("occurrences"), F.count_distinct("tweet_id").alias("posts"))
    )


def mention_counts(spark: SparkSession, base: str) -> DataFrame:
    """Mentioned handles per carrier label: occurrences and distinct posts."""
    a = _archive(spark, base)
    return (
        a.select("airline", "tweet_id", F.explode(X.mentions(F.col("text"))).alias("handle"))
        .groupBy("airline", "handle")
        .agg(F.count("*").alias("occurrences"), F.count_distinct("tweet_id").alias("posts"))
    )


def negative_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Negative posts per carrier and stated reason, with the mean reason confidence."""
    a = _archive(spark, base).where(
        (F.col("airline_sentiment") == "negative") & (F.col("negativereason") != ""))
    conf = F.when(F.col("negativereason_confidence").rlike(DECIMAL_PATTERN),
                  F.col("negativereason_confidence").try_cast("decimal(20,6)"))
    return (
        a.groupBy("airline", "negativereason")
        .agg(F.count("*").alias("rows"), F.count_distinct("tweet_id").alias("posts"),
             F.avg(conf).cast("double").alias("mean_confidence"))
    )


def archive_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per post id: the latest export, i.e. the highest integer retweet count."""
    a = _archive(spark, base)
    rc = parse_integer(F.col("retweet_count"))
    order = F.struct(rc.isNotNull().alias("is_int"), F.coalesce(rc, F.lit(0)).alias("n"))
    return keep_latest(a, ["tweet_id"], order)


def distinct_posters_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct posting users per carrier (HyperLogLog++)."""
    a = _archive(spark, base)
    return a.groupBy("airline").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("name", rsd).alias("posters"))


def _archive_polarity(spark: SparkSession, base: str) -> DataFrame:
    a = spread(_archive(spark, base).select("tweet_id", "text", "airline", "airline_sentiment"))
    return with_polarity(a, _lexicon(spark, base))


def polarity_by_airline(spark: SparkSession, base: str) -> DataFrame:
    """Post volume, scored posts, mean polarity and negative share per carrier."""
    p = _archive_polarity(spark, base)
    scored = F.count("polarity")
    return p.groupBy("airline").agg(
        F.count("*").alias("posts"), scored.alias("scored"),
        F.avg("polarity").alias("mean_polarity"),
        F.when(scored > 0, F.count_if(F.col("polarity") < 0) / scored).alias("negative_share"),
    )


def sentiment_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts between the human label and the sign of the computed polarity."""
    p = _archive_polarity(spark, base)
    predicted = (F.when(F.col("polarity").isNull(), "none").when(F.col("polarity") > 0, "positive")
                 .when(F.col("polarity") < 0, "negative").otherwise("neutral"))
    return (p.groupBy(F.col("airline_sentiment").alias("label"), predicted.alias("predicted"))
            .agg(F.count("*").alias("rows")))


def polarity_percentiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of polarity per carrier."""
    p = _archive_polarity(spark, base).where(F.col("polarity").isNotNull())
    q = F.percentile_approx("polarity", [0.5, 0.9], accuracy)
    return p.groupBy("airline").agg(F.count("*").alias("scored"), q.alias("q")).select(
        "airline", "scored", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def top_negative_posts(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most negative distinct posts per carrier, for customer-care review."""
    p = (_archive_polarity(spark, base).where(F.col("polarity").isNotNull())
         .select("airline", "tweet_id", "text", "polarity").distinct())
    return top_k_per_group(p, ["airline"], k, [F.asc("polarity"), F.asc("tweet_id"), F.asc("text")]) \
        .select("airline", "rank", "tweet_id", "text", "polarity")


def heavy_hitter_words_approx(spark: SparkSession, base: str, support: float = 0.001,
                              error: float = 0.0005) -> DataFrame:
    """Cleaned words holding at least ``support`` of all tokens, found in bounded memory.

    A mergeable frequent-items sketch (``approx_top_k``) runs as a partial
    aggregate in every task, so memory per task is bounded by the sketch size
    and not by the vocabulary. Its map is sized so the count error stays well
    under ``error`` of the token total; words are reported when their estimate
    clears the midpoint between ``support`` and the exclusion bound.
    """
    from pulsewire.operators.sketches import heavy_hitters

    words = _archive(spark, base).select(F.explode(X.clean_tokens(F.col("text"))).alias("word"))
    return heavy_hitters(words, "word", support, error)


def post_lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """How late post messages reach the topic relative to their post time, per UTC day of post time.

    Per day: messages with a post time, late ones (broker time more than an hour
    after post time, the bound the hourly windows wait for), the largest lag in
    seconds, and messages stamped before their post time. Retried copies count.
    """
    use_utc(spark)
    p = M.parse_posts(read_table(spark, base, "post_topic"), keep=("timestamp",))
    lag = (F.unix_micros("timestamp") - F.unix_micros("tweet_created")) / F.lit(1_000_000.0)
    q = p.where(F.col("tweet_created").isNotNull()).select("tweet_created", lag.alias("lag"))
    return q.groupBy(F.to_date("tweet_created").alias("day")).agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("lag") > 3600).alias("late_posts"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") < 0).alias("negative_lag_posts"),
    )
