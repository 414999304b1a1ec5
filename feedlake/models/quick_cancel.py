"""Predict, from a new order's own fields, whether it will be deleted within a second."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from feedlake.operators.feed import MS_PER_MINUTE
from feedlake.operators.frames import aggregate, union_all, with_columns
from feedlake.sources.workspace import materialize, scratch_folder

_SESSION_MS = (570 * MS_PER_MINUTE, 960 * MS_PER_MINUTE)
_FEATURES = {
    "_quote": "quote_id",
    "_quote_and_lot": "concat(quote_id, '/', shares = 100)",
    "_lots": "string(least(shares DIV 100, 10))",
    "_symbol": "stock_symbol",
    "_venue": "concat(exchange_code, '/', system_code)",
    "_in_session": f"string(time_ms BETWEEN {_SESSION_MS[0]} AND {_SESSION_MS[1]})",
}
_NUM_HASHED_FEATURES = 1 << 15
_MAX_ITERATIONS = 12


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(numFeatures=_NUM_HASHED_FEATURES, outputCol="features")
    return hasher.setInputCols(list(_FEATURES)).transform(df)


def train(orders: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on orders labelled with ``quick_cancel``, and save the model.

    All features are categorical, so orders are pre-aggregated and the fit iterates over weighted
    rows instead of the full feed. One featureless pseudo-observation per class keeps the odds
    finite when the training data has only one class or is empty.
    """
    spark = orders.sparkSession
    labelled = with_columns(orders, _FEATURES | {"label": "double(quick_cancel)"})
    weighted = aggregate(labelled, [*_FEATURES, "label"], {"weight": "count(*)"})
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    with scratch_folder(spark, "training") as folder:
        training_data = materialize(union_all([weighted, prior]), folder)
        (total,) = training_data.selectExpr("sum(weight)").first()
        # The L2 penalty acts as a standard normal prior, shrinking rare symbols towards the mean.
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1 / total,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        regression.fit(_hash_features(training_data)).save(model_path)


def score(orders: DataFrame, model_path: str) -> DataFrame:
    """Add each order's ``score``, the quick-cancel probability predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(_hash_features(with_columns(orders, _FEATURES)))
    return predictions.select(
        *orders.columns, vector_to_array("probability")[1].alias("score")
    )
