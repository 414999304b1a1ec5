"""Cluster symbols by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from feedlake.operators import feed
from feedlake.operators.frames import aggregate
from feedlake.session import run_concurrently
from feedlake.sources.workspace import materialize

FEATURE_COLUMNS = ("modifies_per_add", "single_lot_share", "block_share")
_NUM_INITIALISATIONS = 4


def compute_trading_features(lines: DataFrame, min_adds: int = 10) -> DataFrame:
    """Compute each symbol's modify-to-add ratio and its fractions of single-lot and block orders.

    Symbols with fewer than ``min_adds`` new orders have too little data and are excluded.
    """
    counts = aggregate(
        feed.decode_valid_lines(lines, "AM"),
        ["stock_symbol"],
        {
            "adds": "count_if(kind = 'A')",
            "modifies_per_add": "count_if(kind = 'M')",
            "single_lot_share": "count_if(kind = 'A' AND shares = 100)",
            "block_share": "count_if(kind = 'A' AND shares >= 500)",
        },
    )
    ratios = (f"{name} / adds AS {name}" for name in FEATURE_COLUMNS)
    return counts.where(f"adds >= {max(min_adds, 1)}").selectExpr(
        "stock_symbol", *ratios
    )


def cluster_symbols(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``group_id`` from the lowest-cost of several k-means runs on standardised features."""
    features = materialize(features)
    means, stddevs = features.select(
        array(*map(avg, FEATURE_COLUMNS)), array(*map(stddev_pop, FEATURE_COLUMNS))
    ).first()
    if None in means:
        return features.withColumn("group_id", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs, strict=True)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="group_id"
        )
        for seed in range(_NUM_INITIALISATIONS)
    ]
    models = run_concurrently(
        features.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
