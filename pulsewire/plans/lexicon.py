"""A sentiment lexicon for this domain, counted from human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions import text as X
from pulsewire.functions.numbers import round_half_away_ratio

#: Posts that a word must occur in to get a score.
LEAST_POSTS = 10


def word_scores(archive: DataFrame, least: int = LEAST_POSTS) -> DataFrame:
    """``word, score, positive_posts, negative_posts`` from posts labelled ``positive`` or ``negative``.

    The score compares the shares of positive and of negative posts that have the word: 100 if only
    positive ones do, -100 if only negative ones do, 0 if both shares are equal. Exported copies of
    a post count once, as do repeats of a word within a post. Without posts of both labels there is no score.
    """
    words = F.array_distinct(F.coalesce(X.clean_tokens(F.col("text")), F.array().cast("array<string>")))
    # NULL stands for the post itself, so one aggregate counts both the posts and the words in them.
    marks = archive.where(F.col("airline_sentiment").isin("positive", "negative")).select(
        "tweet_id", (F.col("airline_sentiment") == "positive").alias("positive"),
        F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word")).distinct()
    counts = marks.groupBy("word").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n"))
    totals = counts.where("word is null").first()
    if totals is None:
        return counts.where("false").select("word", F.lit(0).alias("score"), F.col("p").alias("positive_posts"), F.col("n").alias("negative_posts"))
    # Products of two counts, as decimals, so that they are exact at any size.
    for_it = F.col("p").cast("decimal(19,0)") * F.lit(totals.n)
    against = F.col("n").cast("decimal(19,0)") * F.lit(totals.p)
    kept = counts.where(F.col("word").isNotNull() & (F.col("p") + F.col("n") >= least) & F.lit(totals.p > 0 and totals.n > 0))
    return kept.select(
        "word", round_half_away_ratio(100 * (for_it - against), for_it + against).cast("int").alias("score"),
        F.col("p").alias("positive_posts"), F.col("n").alias("negative_posts"))


def lexicon_from_labels(spark: SparkSession, base: str) -> DataFrame:
    """Word scores learned from the labelled archive, beside those of the lexicon in use.

    Words that the lexicon lists as intensifiers or negators are left out, as they have no score of their own.
    """
    known = read_table(spark, base, "lexicon").select("word", "kind", F.col("score").alias("known_score"))
    learned = word_scores(read_table(spark, base, "post_archive")).join(known, "word", "left")
    return learned.where("kind is null or kind not in ('intensifier', 'negator')").select(
        "word", "score", "positive_posts", "negative_posts", "known_score")
