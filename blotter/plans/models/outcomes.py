"""Predict the probability of firearm use and of case clearance.

Both models are logistic regressions on the crime type and a few coarse context features. Reports with
identical features and labels are aggregated into one weighted example, so the input is scanned once and
the cost per iteration does not depend on the report count. The report number, victim, status and, for
the firearm model, weapon are never used as features.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from blotter.functions.crime_fields import (
    area_number,
    is_cleared,
    is_firearm,
    is_street,
    occurrence_date,
)
from blotter.functions.temporal import calendar_day, part_of_day
from blotter.functions.text import is_blank
from blotter.operators.bounded import create_local_df
from blotter.operators.joins import lookup_join
from blotter.plans.models.quality import compute_roc_auc, report_quality
from blotter.scratch import StagedDataFrame, checkpoint, new_scratch_path, stage
from blotter.sources.data_folder import DataFolder
from blotter.sources.dataset import Dataset

# Prior standard deviation of a context feature's effect on the log-odds, and its multiplier for the crime
# type. Crime type therefore dominates on small datasets, and context features contribute more as data grows.
_CONTEXT_FEATURE_SPREAD = 0.25
_CRIME_TYPE_WEIGHT = 8

_MAX_ITERATIONS = 30
_EXAMPLES_PER_TASK = 200_000
_LATE_AFTER_DAYS = 7


@dataclass(frozen=True)
class Outcome:
    """A binary target and the context features used to predict it in addition to the crime type."""

    name: str
    label: Callable[[], Column]
    circumstances: tuple[str, ...]


FIREARM_USE = Outcome("is_firearm", is_firearm, ("area", "time", "on_street"))
CLEARANCE = Outcome(
    "is_cleared", is_cleared, ("area", "firearm", "reported_late", "no_method")
)


def train_and_score(
    outcome: Outcome, train_df: DataFrame, test_df: DataFrame, output: str
) -> DataFrame:
    """Train on the reports of `train_df` not in `test_df`, then save and reload the model and score `test_df`.

    The test ROC AUC is written to the `quality` table, along with that of a baseline that predicts
    each crime type's positive rate in the training data.
    """
    spark = train_df.sparkSession
    positive_rate = F.sum(col("weight") * col("label")) / F.sum("weight")
    train_only_df = lookup_join(
        train_df, test_df.select("dr_no").distinct(), ["dr_no"], "anti"
    )
    training = stage(
        _build_weighted_examples(outcome, train_only_df),
        reports=zeroifnull(F.sum("weight")),
        share=positive_rate,
    )
    _save(_fit(training), spark, output)

    predictions = _score_examples(outcome, test_df, load_model(spark, output))
    baseline_rates = training.frame.groupBy("crm_cd").agg(
        positive_rate.alias("baseline")
    )
    eval_df = lookup_join(predictions, baseline_rates, ["crm_cd"], "left").fillna(
        training.measures["share"] or 0, "baseline"
    )
    report_quality(
        spark,
        output,
        "area_under_roc",
        *compute_roc_auc(eval_df, "probability", "baseline"),
    )
    return _join_scores(outcome, test_df, predictions)


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model saved in `output`."""
    model_dir = Dataset(spark, output, "current_model").read().first().folder
    return PipelineModel.load(f"{output}/{model_dir}")


def score(outcome: Outcome, crimes: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each report's number, actual outcome and predicted `probability`."""
    return _join_scores(outcome, crimes, _score_examples(outcome, crimes, model))


def predict_firearm_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict firearm use for each recent report; a high probability may indicate a missing weapon code."""
    historical, recent = DataFolder(spark, data_dir).crime_files().values()
    return train_and_score(
        FIREARM_USE,
        historical,
        recent,
        output or new_scratch_path(spark, "firearm-model"),
    )


def predict_case_clearance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the clearance probability of each recent report, training on the older crime file."""
    historical, recent = DataFolder(spark, data_dir).crime_files().values()
    return train_and_score(
        CLEARANCE,
        historical,
        recent,
        output or new_scratch_path(spark, "clearance-model"),
    )


def _extract_features(outcome: Outcome, crimes: DataFrame) -> DataFrame:
    """Return each report's number and a `situation` struct of its crime type, label and context features."""
    feature_exprs = {
        "area": area_number(),
        "time": part_of_day("time_occ"),
        "on_street": is_street(),
        "firearm": is_firearm(),
        "reported_late": datediff(calendar_day("date_rptd"), occurrence_date())
        > _LATE_AFTER_DAYS,
        "no_method": isnull("mocodes") | is_blank("mocodes"),
    }
    label = outcome.label().cast("int").alias("label")
    example = struct(
        "crm_cd",
        label,
        *(feature_exprs[name].alias(name) for name in outcome.circumstances),
    )
    return crimes.select("dr_no", example.alias("situation"))


def _build_weighted_examples(outcome: Outcome, crimes: DataFrame) -> DataFrame:
    """Build a weighted bag of terms per `situation`. Null and malformed values are terms too; scoring ignores unseen terms."""

    def to_term(name: str) -> Column:
        return concat_ws(" ", lit(name), col("situation")[name])

    terms = concat(
        array_repeat(to_term("crm_cd"), _CRIME_TYPE_WEIGHT),
        array(*map(to_term, outcome.circumstances)),
    )
    counts = (
        _extract_features(outcome, crimes)
        .groupBy("situation")
        .agg(count("*").alias("weight"))
    )
    return counts.select(
        "*", "situation.crm_cd", "situation.label", terms.alias("terms")
    )


def _score_examples(
    outcome: Outcome, crimes: DataFrame, model: PipelineModel
) -> DataFrame:
    predictions = model.transform(_build_weighted_examples(outcome, crimes))
    probability = vector_to_array("probability")[1].alias("probability")
    return checkpoint(
        predictions.select("situation", "crm_cd", "label", "weight", probability)
    )


def _join_scores(
    outcome: Outcome, crimes: DataFrame, predictions: DataFrame
) -> DataFrame:
    joined = lookup_join(
        _extract_features(outcome, crimes),
        predictions.select("situation", "probability"),
        ["situation"],
    )
    return joined.select(
        "dr_no", (col("situation.label") == 1).alias(outcome.name), "probability"
    )


def _fit(training: StagedDataFrame) -> PipelineModel:
    # Add one placeholder example per class so the model is defined even if the data contains only one class.
    placeholders = create_local_df(
        training.frame.sparkSession,
        [(["blank"], label, 1) for label in (0, 1)],
        "terms array<string>, label int, weight bigint",
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features")
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=1 / ((training.measures["reports"] + 2) * _CONTEXT_FEATURE_SPREAD**2),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    examples = (
        training.frame.select(placeholders.columns)
        .union(placeholders)
        .coalesce(training.n_rows // _EXAMPLES_PER_TASK + 1)
    )
    return Pipeline(stages=[vectorizer, classifier]).fit(examples)


def _save(model: PipelineModel, spark: SparkSession, output: str) -> None:
    """Save the model to a new directory, updating the `current_model` pointer only after the write completes."""
    model_dir = f"models/{uuid.uuid4().hex}"
    model.save(f"{output}/{model_dir}")
    Dataset(spark, output, "current_model").write(
        create_local_df(spark, [(model_dir,)], "folder string")
    )
