"""Learn police area boundaries from report coordinates.

The model is a multi-resolution grid over the city that stores the dominant area of each cell. A prediction is
a weighted vote of a point's cells, with finer cells weighted higher. Coarse cells cover locations with no nearby
reports and outvote isolated mislabelled ones; fine cells resolve boundaries. The city's extent bounds model size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from blotter.functions.crime_fields import CITY_LAT, CITY_LON, area_number, in_city
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import join_nearest_euclidean
from blotter.operators.ranking import first_per_group
from blotter.plans.incidents import count_incidents_by_location, incident_weighted_mean
from blotter.plans.models.quality import report_quality
from blotter.scratch import checkpoint, new_scratch_path
from blotter.sources.data_folder import DataFolder
from blotter.sources.dataset import Dataset

# Cell sizes range from the whole city down to about 200 metres. The size ratio is not an integer, so
# cell boundaries do not align across levels.
_GRID_LEVELS = 14
_COARSEST_DEGREES = 1.0
_CELL_SIZE_RATIO = 1.6
_LEVEL_WEIGHT_FACTOR = 1.3

_POINT_KEY = ["lat", "lon"]
_CELL_KEY = ["level", "cell_y", "cell_x"]


def fit_area_map(labelled: DataFrame) -> DataFrame:
    """Compute the dominant area of each grid cell from locations with lat, lon, area and n_incidents.

    A location's total vote is below one regardless of its incident count, so it cannot shift a boundary alone.
    """
    vote = col("n_incidents") / (
        F.sum("n_incidents").over(Window.partitionBy(*_POINT_KEY)) + 1
    )
    votes = (
        _explode_grid_cells(labelled.withColumn("vote", vote))
        .groupBy(*_CELL_KEY, "area")
        .agg(F.sum("vote").alias("votes"))
    )
    return votes.groupBy(*_CELL_KEY).agg(
        expr("min_by(area, struct(-round(votes, 6), area)) AS predicted_area"),
        expr("max(votes) / (sum(votes) + 1) AS confidence"),
    )


def predict_areas(points: DataFrame, area_map: DataFrame) -> DataFrame:
    """Add `predicted_area` to distinct points within the city, using only lat and lon."""
    vote_weight = col("confidence") * F.pow(lit(_LEVEL_WEIGHT_FACTOR), "level")
    votes = (
        lookup_join(_explode_grid_cells(points), area_map, _CELL_KEY, "left")
        .groupBy(*points.columns, "predicted_area")
        .agg(F.round(F.sum(vote_weight), 6).alias("votes"))
    )
    return first_per_group(votes, _POINT_KEY, [desc("votes"), "predicted_area"]).drop(
        "votes"
    )


def train_and_predict_areas(
    past: DataFrame, recent: DataFrame, output: str
) -> DataFrame:
    """Train on historical reports, save the model and use it to predict the area of each recent location.

    Writes accuracy on the recent reports to the `quality` table, alongside the accuracy of a
    nearest-centroid baseline.
    """
    spark = past.sparkSession
    train_locations = checkpoint(
        _aggregate_city_locations(past).filter("area IS NOT NULL")
    )
    area_map = Dataset(spark, output, "area_map").write(fit_area_map(train_locations))

    test_locations = checkpoint(_aggregate_city_locations(recent))
    centroids = train_locations.groupBy(col("area").alias("baseline_area")).agg(
        incident_weighted_mean("lon").alias("x"),
        incident_weighted_mean("lat").alias("y"),
        lit(0.0).alias("z"),
    )
    points = test_locations.select(*_POINT_KEY).distinct()
    baseline_predictions = join_nearest_euclidean(
        points.selectExpr("*", "lon AS x", "lat AS y", "0D AS z"), centroids, _POINT_KEY
    )
    match_counts = checkpoint(
        test_locations.join(predict_areas(points, area_map), _POINT_KEY)
        .join(baseline_predictions, _POINT_KEY, "left")
        .groupBy(*_POINT_KEY, "predicted_area")
        .agg(
            expr("sum(if(area IS NOT NULL, n_incidents, 0)) AS n_labelled"),
            expr("sum(if(area = predicted_area, n_incidents, 0)) AS n_agree"),
            expr("sum(if(area = baseline_area, n_incidents, 0)) AS n_baseline"),
        )
    )
    accuracies = match_counts.select(
        *(
            try_divide(F.sum(count_col), F.sum("n_labelled"))
            for count_col in ("n_agree", "n_baseline")
        )
    )
    report_quality(spark, output, "accuracy", *accuracies.first())
    return match_counts.select(*_POINT_KEY, "n_labelled", "predicted_area", "n_agree")


def predict_area_from_location(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the area of every recent crime location with a model trained on the historical crime file."""
    past, recent = DataFolder(spark, data_dir).crime_files().values()
    return train_and_predict_areas(
        past, recent, output or new_scratch_path(spark, "area-model")
    )


def _aggregate_city_locations(crimes: DataFrame) -> DataFrame:
    return count_incidents_by_location(crimes.filter(in_city()), area_number())


def _explode_grid_cells(points: DataFrame) -> DataFrame:
    cell_sizes = ", ".join(
        f"{_COARSEST_DEGREES / _CELL_SIZE_RATIO**level}D"
        for level in range(_GRID_LEVELS)
    )
    return points.selectExpr(
        "*", f"posexplode(array({cell_sizes})) AS (level, side)"
    ).selectExpr(
        *points.columns,
        "level",
        f"int((lat - {CITY_LAT[0]}D) / side) AS cell_y",
        f"int((lon - {CITY_LON[0]}D) / side) AS cell_x",
    )
