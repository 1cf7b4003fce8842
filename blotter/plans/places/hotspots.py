"""Hotspot rankings and density maps of the locations with the most crime."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from blotter.functions.crime_fields import is_located
from blotter.functions.statistics import binomial_tail
from blotter.functions.text import tidy_address
from blotter.operators.columns import with_columns_once
from blotter.operators.lattice import with_nodes_within
from blotter.operators.ranking import top_per_group
from blotter.plans.incidents import (
    count_incidents_by_location,
    crime_total,
    filter_valid_dates,
    filter_valid_dates_and_areas,
)
from blotter.scratch import stage
from blotter.sources.data_folder import DataFolder

CELLS_PER_DEGREE = 200

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14

# A frequent-items sketch that tracks m items overcounts by at most 2.7 / m of all rows.
_SKETCH_CAPACITY_FACTOR = 10
_MERGE_TASKS = 256


def find_yearly_hotspots(
    crimes: DataFrame, top_n: int = 10, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return each year's top grid cells by crime count, with adjacent-cell totals and consecutive years in the top N."""
    cell_cols = ["cell_y", "cell_x"]
    counts = (
        _select_year_and_cell(crimes, cells_per_degree)
        .groupBy("year", "y", "x")
        .count()
    )
    with_neighbour_totals = (
        counts.selectExpr(
            "*", "explode(array(-1, 0, 1)) AS north", "explode(array(-1, 0, 1)) AS east"
        )
        .selectExpr(
            "year",
            "y + north AS cell_y",
            "x + east AS cell_x",
            "count",
            "north = 0 AND east = 0 AS own",
        )
        .groupBy("year", *cell_cols)
        .agg(
            expr("sum(if(own, count, 0)) AS crime_total"),
            expr("sum(if(own, 0, count)) AS around_total"),
        )
        .filter("crime_total > 0")
    )
    return (
        top_per_group(
            with_neighbour_totals, ["year"], [desc("crime_total"), *cell_cols], top_n
        )
        .withColumn(
            "spell",
            col("year")
            - row_number().over(Window.partitionBy(*cell_cols).orderBy("year")),
        )
        .withColumn(
            "streak",
            row_number().over(Window.partitionBy(*cell_cols, "spell").orderBy("year")),
        )
        .select("year", "ranking", *cell_cols, "crime_total", "around_total", "streak")
    )


def find_emerging_hotspots(
    crimes: DataFrame,
    since: int,
    false_discovery_rate: float = 0.05,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Find grid cells with a significantly high share of their crimes in or after the year `since`.

    `expected_total` is a cell's expected recent count at the citywide rate, and `p_value` comes from a one-sided
    exact binomial test. Because thousands of cells are tested, the results are filtered to keep the expected share
    of false positives at or below `false_discovery_rate` (Benjamini and Hochberg, 1995).
    """
    is_recent = col("year") >= since
    by_cell = _select_year_and_cell(crimes, cells_per_degree).groupBy(
        col("y").alias("cell_y"), col("x").alias("cell_x")
    )
    counts = by_cell.agg(
        count_if(~is_recent).alias("earlier_total"),
        count_if(is_recent).alias("recent_total"),
    )
    total = "(earlier_total + recent_total)"
    all_cells = stage(
        counts, share=expr(f"zeroifnull(sum(recent_total) / sum({total}))")
    )
    above_expected = all_cells.frame.withColumn(
        "expected_total", expr(total) * all_cells.measures["share"]
    )
    above_expected = above_expected.filter("recent_total > expected_total")
    candidates = stage(
        above_expected.withColumn(
            "p_value", binomial_tail("recent_total", total, all_cells.measures["share"])
        )
    )
    # The p-value threshold depends on the number of selected cells, so lower both until they converge.
    significant = candidates.frame
    n_selected = candidates.n_rows
    while n_selected:
        significant = candidates.frame.filter(
            col("p_value") <= false_discovery_rate * n_selected / all_cells.n_rows
        )
        if (n_significant := significant.count()) == n_selected:
            break
        n_selected = n_significant
    return significant


def compute_density_surface(
    crimes: DataFrame,
    bandwidth_km: float = 1.0,
    min_density: float = 0.5,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Estimate the density at each grid node, weighting nearby crimes by a quartic kernel of their distance."""
    kernel = F.pow(1 - F.pow(col("node_km") / bandwidth_km, 2), 2)
    return (
        with_nodes_within(
            count_incidents_by_location(crimes), cells_per_degree, bandwidth_km
        )
        .groupBy("node_y", "node_x")
        .agg(F.sum(col("n_incidents") * kernel).alias("density"))
        .filter(col("density") >= min_density)
    )


def estimate_distinct_locations(crimes: DataFrame) -> DataFrame:
    """Estimate distinct crime locations per area and year, plus a rollup row per area with a null year.

    The rollup merges the yearly HyperLogLog sketches, so raw locations are never shuffled.
    """
    yearly_sketches = (
        filter_valid_dates_and_areas(crimes.filter(is_located()))
        .groupBy("area", "year")
        .agg(
            crime_total(),
            hll_sketch_agg(xxhash64("lat", "lon"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return yearly_sketches.groupingSets(
        [["area", "year"], ["area"]], "area", "year"
    ).agg(
        F.sum("crime_total").alias("crime_total"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_locations"),
    )


def find_frequent_addresses(crimes: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find addresses with at least 1 / `one_in_n` of the crimes in a single scan, normalising case and whitespace.

    Only frequent-items sketches are shuffled, and they are merged in two stages so that no single task
    receives them all. Counts are never underestimated, so there are no false negatives, and they are
    overestimated by less than half the threshold.
    """
    capacity = _SKETCH_CAPACITY_FACTOR * one_in_n
    sketches = (
        with_columns_once(crimes, {"address": tidy_address("address")})
        .filter("address IS NOT NULL")
        .select("address", (spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(address, {capacity})").alias("sketch"),
            crime_total(),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
    )
    return (
        sketches.groupBy(lit("all").alias("scope"))
        .agg(
            expr(top_k_expr).alias("leaders"), F.sum("crime_total").alias("crime_total")
        )
        .select("crime_total", inline("leaders").alias("address", "approx_total"))
        .filter(col("approx_total") * one_in_n >= col("crime_total"))
        .drop("crime_total")
    )


def grid_hotspots_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten grid cells with the most crimes in each year."""
    return find_yearly_hotspots(DataFolder(spark, data_dir).crimes())


def emerging_hotspots(
    spark: SparkSession, data_dir: str, since: int = 2020
) -> DataFrame:
    """Return the grid cells where crime has grown significantly faster than in the rest of the city."""
    return find_emerging_hotspots(DataFolder(spark, data_dir).crimes(), since)


def crime_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density heat map from both crime files."""
    return compute_density_surface(DataFolder(spark, data_dir).crimes())


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crime locations in each area."""
    return estimate_distinct_locations(DataFolder(spark, data_dir).crimes())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses estimated to account for at least 0.1 percent of all crimes."""
    return find_frequent_addresses(DataFolder(spark, data_dir).crimes())


def _select_year_and_cell(crimes: DataFrame, cells_per_degree: int) -> DataFrame:
    cell_exprs = [
        f"int(floor(lat * {cells_per_degree})) AS y",
        f"int(floor(lon * {cells_per_degree})) AS x",
    ]
    return filter_valid_dates(crimes.filter(is_located())).selectExpr(
        "year", *cell_exprs
    )
