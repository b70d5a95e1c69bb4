"""A sentiment classifier learned from the human labels of archived posts.

Features come from the text only: lower-cased ``[a-z0-9]`` word runs minus the
cleaner's stop words, as unigrams and bigrams, hashed and IDF-weighted; a
multinomial logistic regression with class weights (so the rarer labels are
not drowned by the majority label) predicts ``negative``, ``neutral`` or
``positive``. The fitted pipeline is saved so the streaming scorer can load it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.functions.text import STOPWORDS
from pulsewire.session import run_folder

LABELS = ("negative", "neutral", "positive")


def split_archive(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (id not ending in ``0``) and held-out posts (one row per id ending in ``0``).

    A repeated held-out id keeps its first row by label, then text.
    """
    train = archive.where(~F.col("tweet_id").endswith("0"))
    first = F.min(F.struct("airline_sentiment", "text")).alias("r")
    held = (archive.where(F.col("tweet_id").endswith("0")).groupBy("tweet_id").agg(first)
            .select("tweet_id", F.col("r.airline_sentiment").alias("airline_sentiment"), F.col("r.text").alias("text")))
    return train, held


def sentiment_pipeline(num_features: int = 1 << 16):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, StopWordsRemover,
                                    StringIndexer)

    indexer = StringIndexer(inputCol="airline_sentiment", outputCol="label", stringOrderType="alphabetAsc",
                            handleInvalid="skip")
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(text, '') AS text_in FROM __THIS__"),
        RegexTokenizer(inputCol="text_in", outputCol="words", pattern="[a-z0-9]+", gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=list(STOPWORDS)),
        NGram(n=2, inputCol="kept", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(kept, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        indexer,
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", regParam=0.02, elasticNetParam=0.0, maxIter=40),
    ]), indexer


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Weight each row by ``N / (labels * rows of its label)``: every label weighs the same in total.

    The per-label counts are one row per label (three), so they are broadcast.
    """
    counts = rows.groupBy("airline_sentiment").agg(F.count("*").alias("n_label"))
    whole = Window.partitionBy()
    mean = F.sum("n_label").over(whole) / F.count("*").over(whole)
    weights = counts.select("airline_sentiment", (mean / F.col("n_label")).alias("weight"))
    return rows.join(F.broadcast(weights), "airline_sentiment")


def train_sentiment_model(train: DataFrame, path: str | None = None):
    """Fit the pipeline on labelled rows (``text``, ``airline_sentiment``); save it to ``path``."""
    from pyspark.ml.feature import IndexToString

    labelled = with_class_weights(train.where(F.col("airline_sentiment").isin(*LABELS))).persist()
    try:
        pipeline, _ = sentiment_pipeline()
        model = pipeline.fit(labelled)
    finally:
        labelled.unpersist()
    labels = model.stages[-2].labels
    from pyspark.ml import PipelineModel

    full = PipelineModel(stages=[*model.stages,
                                 IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)])
    if path:
        full.write().overwrite().save(path)
    return full


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows plus ``predicted`` label, from text alone."""
    scoring = [s for s in model.stages if type(s).__name__ != "StringIndexerModel"]
    from pyspark.ml import PipelineModel

    return PipelineModel(stages=scoring).transform(rows)


def sentiment_classifier_train(spark: SparkSession, base: str) -> DataFrame:
    """Train on the labelled archive, save the model, and label the held-out posts."""
    archive = read_table(spark, base, "post_archive")
    train, held = split_archive(archive)
    model = train_sentiment_model(train, f"{run_folder(spark, 'classifier')}/model")
    return predict(model, held).select("tweet_id", "predicted")
