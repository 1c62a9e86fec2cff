"""Model helpers on ``pyspark.ml``: feature assembly, cached training and k-means to convergence.

Training sets are persisted (memory, spilling to disk) only for the duration of a fit:
iterative learners scan their input many times and must not re-parse raw text each
pass. Lost cached blocks are rebuilt from lineage, so a lost executor costs time, not
results.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a dense feature vector built from ``features`` (all must be non-null)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def drop_null_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


@contextmanager
def cached(df: DataFrame):
    """Persist ``df`` for the body of the ``with`` block, then release it."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def kmeans_until_stable(
    df: DataFrame,
    features_col: str,
    k: int,
    seed: int = SEED,
    max_iter: int = 1000,
    prediction_col: str = "prediction",
) -> KMeansModel:
    """Euclidean k-means iterated until no centre moves (tolerance 0), i.e. until the
    assignments stop changing; the final centres are the means of their rows. Raises if
    ``max_iter`` passes were not enough."""
    km = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=0.0,
        featuresCol=features_col,
        predictionCol=prediction_col,
        distanceMeasure="euclidean",
    )
    model = km.fit(df)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means assignments still changed after {max_iter} passes")
    return model
