"""Detect anomalous reports whose rare field combinations may indicate data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from blotter.functions.crime_fields import area_number, is_located
from blotter.functions.temporal import part_of_day
from blotter.operators.joins import lookup_join
from blotter.scratch import stage
from blotter.sources.data_folder import DataFolder

# Maps each feature to the feature it is conditioned on (its context), if any.
CONDITIONING_FEATURES = {
    "crime_type": None,
    "weapon": "crime_type",
    "premises": "crime_type",
    "time": "crime_type",
    "place": None,
    "area": "place",
}

_CELLS_PER_DEGREE = 50

# Pseudocount that smooths contexts with few reports toward the marginal distribution.
_SMOOTHING_PSEUDOCOUNT = 20


def score_anomalies(crimes: DataFrame) -> DataFrame:
    """Score each report by how unusual its combination of crime type, weapon, premises, time and location is.

    A feature's surprisal is -log2 of its value's conditional probability, centred on the feature's mean
    over all reports. `score` is the sum of the above-mean surprisals, in bits, and `main_reason` is the
    feature with the highest. Missing and malformed values are treated as categories, and are usually rare.
    """
    reports = _hash_features(crimes)
    feature_keys = {feature: _feature_key(feature) for feature in CONDITIONING_FEATURES}
    surprisal_lookup = stage(
        _compute_surprisal(reports.select(inline(array(*feature_keys.values()))))
    )
    for feature, feature_key in feature_keys.items():
        keyed = reports.withColumn("key", xxhash64(feature_key))
        reports = (
            lookup_join(keyed, surprisal_lookup, ["key"])
            .drop("key")
            .withColumnRenamed("bits", f"{feature}_bits")
        )

    surprisals = {feature: col(f"{feature}_bits") for feature in CONDITIONING_FEATURES}
    top_feature = greatest(
        *(
            struct(surprisals[feature].alias("bits"), lit(feature).alias("facet"))
            for feature in surprisals
        )
    )
    score = sum(greatest(surprisal, lit(0.0)) for surprisal in surprisals.values())
    return reports.select(
        "dr_no",
        score.alias("score"),
        top_feature["facet"].alias("main_reason"),
        *surprisals.values(),
    )


def unusual_incident_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing feature for every report in both crime files."""
    return score_anomalies(DataFolder(spark, data_dir).crimes())


def _hash_features(crimes: DataFrame) -> DataFrame:
    """Hash each report's features. Hashes are faster to aggregate and join on than strings, and are never null."""
    cell = struct(*(floor(col(axis) * _CELLS_PER_DEGREE) for axis in ("lat", "lon")))
    feature_exprs = {
        "crime_type": col("crm_cd"),
        "weapon": col("weapon_used_cd"),
        "premises": col("premis_desc"),
        "time": part_of_day("time_occ"),
        "place": when(is_located(), cell),
        "area": area_number(),
    }
    return crimes.select(
        "dr_no",
        *(xxhash64(expr).alias(feature) for feature, expr in feature_exprs.items()),
    )


def _feature_key(feature: str) -> Column:
    """Build a struct of the feature's index, context value and own value."""
    feature_index = lit(list(CONDITIONING_FEATURES).index(feature))
    context = (
        col(CONDITIONING_FEATURES[feature])
        if CONDITIONING_FEATURES[feature]
        else lit(0).cast("bigint")
    )
    return struct(
        feature_index.alias("facet"),
        context.alias("context"),
        col(feature).alias("value"),
    )


def _compute_surprisal(occurrences: DataFrame) -> DataFrame:
    """Compute mean-centred surprisal in bits per (feature, context, value). Windows run over the aggregated counts."""

    def sum_counts(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("facet", *partition_cols))

    marginal_prob = sum_counts("value") / sum_counts()
    conditional_prob = (col("count") + _SMOOTHING_PSEUDOCOUNT * marginal_prob) / (
        sum_counts("context") + _SMOOTHING_PSEUDOCOUNT
    )
    mean_surprisal = (
        F.sum(col("count") * col("bits")).over(Window.partitionBy("facet"))
        / sum_counts()
    )
    join_key = xxhash64(struct("facet", "context", "value")).alias("key")
    counts = (
        occurrences.groupBy("facet", "context", "value")
        .count()
        .withColumn("bits", -log2(conditional_prob))
    )
    return counts.select(
        join_key, F.round(col("bits") - mean_surprisal, 6).alias("bits")
    )
