"""K-means clustering on column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.learning.scores import round_to_grid
from tallymart.scratch import materialize
from tallymart.session import run_in_parallel

_RESTARTS = 3
_MIN_STDDEV = 1e-12


def standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``; constant features become 0."""
    moments = df.agg(*[F.struct(F.avg(x), F.stddev_pop(x)) for x in features]).first()
    return [
        (x - mean) / stddev if (stddev or 0) > _MIN_STDDEV else F.lit(0.0)
        for x, (mean, stddev) in zip(features, moments, strict=True)
    ]


def fit_clusters(
    df: DataFrame, features: Sequence[Column], num_clusters: int, grid_step: float = 0.1
) -> Column:
    """Fit k-means on standardised ``features`` and return the nearest centre's zero-based index.

    Centres are indexed in coordinate order. Training uses the mean of each grid cell of width
    ``grid_step``, weighted by row count, so the training set does not scale with the input. The
    lowest-cost model from several restarts is used.
    """
    cells = materialize(
        df.groupBy(
            *[
                round_to_grid(x, grid_step).alias(f"x{i}")
                for i, x in enumerate(features)
            ]
        ).agg(
            F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight")
        )
    ).select(array_to_vector(F.col("mean")).alias("features"), "weight")
    if cells.isEmpty():
        return F.lit(0)

    estimators = [
        KMeans(k=num_clusters, weightCol="weight", seed=seed, maxIter=100, tol=0.01)
        for seed in range(_RESTARTS)
    ]
    models = run_in_parallel(
        df.sparkSession, [partial(kmeans.fit, cells) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    distances = [
        sum((x - c) * (x - c) for x, c in zip(features, centre)) for centre in centres
    ]
    indexed = [
        F.struct(distance, F.lit(i).alias("number"))
        for i, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*indexed))["number"]
