"""Evaluate a model against its baseline and persist the metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, posexplode

from blotter.operators.bounded import create_local_df
from blotter.sources.dataset import Dataset

_SCORE_BINS = 100_000

log = logging.getLogger(__name__)


def report_quality(
    spark: SparkSession,
    output: str,
    metric: str,
    model_value: float | None,
    baseline_value: float | None,
) -> None:
    """Log the metric and write it to the `quality` table. Undefined values are null."""
    log.info("%s: model %s, baseline %s", metric, model_value, baseline_value)
    metrics = create_local_df(
        spark,
        [(metric, model_value, baseline_value)],
        "measure string, model double, baseline double",
    )
    Dataset(spark, output, "quality").write(metrics)


def read_quality(spark: SparkSession, output: str) -> DataFrame:
    """Read the model and baseline metrics that the latest run wrote to `output`."""
    return Dataset(spark, output, "quality").read()


def compute_roc_auc(predictions: DataFrame, *score_cols: str) -> list[float | None]:
    """Compute the ROC AUC of each score column, counting ties as half. Scores must be between 0 and 1.

    Each row needs a `label` of 0 or 1 and a sample `weight`. All columns are evaluated in a single scan,
    using histograms with a fixed number of bins.
    """
    bins = (
        predictions.select(
            "label", "weight", posexplode(array(*score_cols)).alias("scorer", "score")
        )
        .groupBy("scorer", floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            expr("sum(double(weight) * label) AS hits"),
            expr("sum(double(weight) * (1 - label)) AS misses"),
        )
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("scorer").orderBy("bin"))
        - col("misses") / 2
    )
    auc_df = (
        bins.withColumn("outranked", negatives_below)
        .groupBy("scorer")
        .agg(expr("try_divide(sum(hits * outranked), sum(hits) * sum(misses))"))
    )
    auc_by_index = dict(auc_df.collect())
    return [auc_by_index.get(index) for index in range(len(score_cols))]
