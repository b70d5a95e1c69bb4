"""Customer clustering with Spark ML."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_segments(df: DataFrame, key: str, features: list[str], k: int, seed: int) -> DataFrame:
    """Assign each row a ``segment`` in ``0..k-1`` by k-means on standardised ``features``.

    Features are assembled into a vector, scaled to zero mean and unit variance
    (so days, counts and money weigh alike) and clustered with k-means||
    initialisation; both scaling statistics and centroid updates are
    distributed aggregates.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = df.select(key, *[F.col(c).cast("double").alias(c) for c in features]).na.drop(subset=features)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipe.fit(data)
    return model.transform(data).select(key, *features, F.col("segment").cast("int"))
