"""Classification from boolean features.

Training rows with identical features and label are first aggregated into weighted patterns. There are at
most 2^features patterns per label regardless of table size, so the training data is scanned once rather
than once per iteration. Sorting the patterns makes the fitted model independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, zeroifnull

from taxaloom.sources.scratch import materialise

MAX_FEATURES = 16
REGULARISATION = 0.001
MAX_ITERATIONS = 25


def predict_class_probabilities(
    df: DataFrame, train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add a `probabilities` array, indexed by class, to `df`.

    Features are boolean columns, with null treated as false. `label` holds zero-based class indices.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"more than {MAX_FEATURES} features make too many patterns to fit in one task"
        )
    feature_vector = array_to_vector(
        array(*(zeroifnull(col(name).cast("double")) for name in features))
    )
    patterns_df = (
        train_df.fillna(False, list(features)).groupBy(label, *features).count()
    )
    patterns_df = materialise(
        patterns_df.repartition(1).sortWithinPartitions(label, *features)
    )
    estimator = LogisticRegression(
        labelCol=label,
        weightCol="count",
        family="multinomial",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(patterns_df.withColumn("features", feature_vector))
    predictions_df = model.transform(df.withColumn("features", feature_vector))
    return predictions_df.select(
        *df.columns, vector_to_array(col("probability")).alias("probabilities")
    )
