"""Exact neighbour searches between two large point sets, avoiding all-pairs comparisons in dense cells.

Both `probes` (query points) and `sites` have x, y, z columns and should be aggregated to one row per location.
They are matched by an equi-join on cubic grid cells. Dense cells are recursively subdivided, and their
sites are summarised as bounding boxes. A box entirely inside or outside the search radius is resolved from
its summary, and only partially overlapping boxes are expanded.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nth_value, when

from blotter.operators.cells import (
    AXES,
    BOX,
    POINT,
    Box,
    cell_of,
    max_box_distance,
    min_box_distance,
    explode_nearby_cells,
)
from blotter.operators.joins import lookup_join, get_shuffle_partitions
from blotter.operators.unions import union_tables
from blotter.scratch import StagedDataFrame, checkpoint, stage

SITES_PER_CELL_CONF = "spark.blotter.sitesPerCell"
DEFAULT_SITES_PER_CELL = 128

_SPLITS_PER_AXIS = 4
_MIN_CELL_SIZE_KM = 1e-4
_SITE = Box.point("site_{}")


def sum_weights_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    on: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Compute partial sums of site `weight` within `radius` of each probe, for the caller to aggregate.

    Returns the probe columns, the site columns in `by`, and `weight`. Each site within the radius is
    counted in exactly one row per probe. The probe and site must also match on the join keys `on` and
    satisfy `where`, a predicate on the probe columns and `by`.
    """
    is_candidate = (min_box_distance(POINT, BOX) <= radius) & (
        lit(True) if where is None else where
    )
    cell_to_expand = when(
        max_box_distance(POINT, BOX) > radius, col("inner_cell")
    ).alias("cell")
    group_cols = [*probes.columns, *by]
    join_keys = ["cell", *on]

    *upper_levels, leaf_level = _build_weighted_levels(sites, 2 * radius, [*on, *by])
    frontier_df = _with_root_cells(probes, radius, crowded=bool(upper_levels))
    partial_sums = []
    for level in upper_levels:
        matched_df = lookup_join(frontier_df, level, join_keys).filter(is_candidate)
        matched_df = checkpoint(
            matched_df.groupBy(*group_cols, cell_to_expand).agg(
                F.sum("weight").alias("weight")
            )
        )
        partial_sums.append(matched_df.filter("cell IS NULL"))
        frontier_df = matched_df.filter("cell IS NOT NULL").drop("weight")
        join_keys = ["cell", *on, *by]
    partial_sums.append(
        lookup_join(frontier_df, leaf_level, join_keys).filter(is_candidate)
    )
    return union_tables(df.select(*group_cols, "weight") for df in partial_sums)


def join_nearest_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    key_cols: Sequence[str],
    radius: float,
    k: int = 1,
    widen: Callable[[Column], Column] = lambda distance: distance,
) -> DataFrame:
    """Join each probe, identified by `key_cols`, to its nearest sites within `radius`.

    Keeps every site no farther than `widen(distance to the k-th nearest site)`, including ties. Returns
    the probe columns, the sites' non-coordinate columns and the Euclidean distance `chord`.
    """
    within_bound = col("bound").isNull() | (col("chord") <= widen(col("bound")))
    site_distance = min_box_distance(POINT, _SITE)

    def prune_candidates(df: DataFrame, max_distance: Column) -> DataFrame:
        """Prune by a bound on the k-th nearest distance. Each row has a site between `chord` and `max_distance` away."""
        probe_window = Window.partitionBy(*key_cols).orderBy("at_most")
        probe_window = probe_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = df.filter(col("chord") <= radius).withColumn("at_most", max_distance)
        return df.withColumn(
            "bound", nth_value("at_most", k).over(probe_window)
        ).filter(within_bound)

    levels, points = _build_spatial_index(sites, 2 * radius)
    frontier_df = _with_root_cells(probes, radius, crowded=bool(levels))
    for boxes in levels:
        matched_df = lookup_join(frontier_df, boxes, ["cell"]).withColumn(
            "chord", min_box_distance(POINT, BOX)
        )
        matched_df = prune_candidates(matched_df, max_box_distance(POINT, BOX))
        frontier_df = matched_df.select(
            *probes.columns, col("inner_cell").alias("cell")
        )

    # The minimum distance per cell needs no sort and prunes nearly all other sites.
    cell_min_df = (
        lookup_join(frontier_df, points, ["cell"])
        .groupBy(frontier_df.columns)
        .agg(F.min(site_distance).alias("chord"))
    )
    pairs = lookup_join(
        prune_candidates(cell_min_df, col("chord")), points, ["cell"]
    ).withColumn("chord", site_distance)
    nearest_df = prune_candidates(pairs.filter(within_bound), col("chord"))
    return nearest_df.select(*probes.columns, *sites.drop(*AXES).columns, "chord")


def _with_root_cells(probes: DataFrame, radius: float, crowded: bool) -> DataFrame:
    """Explode probes to nearby root cells. Repartition if `crowded`, as probes then cost far more than their size suggests."""
    if crowded:
        probes = probes.repartition(
            get_shuffle_partitions(probes.sparkSession), *probes.columns
        )
    return explode_nearby_cells(probes, POINT, radius, 2 * radius)


def _build_weighted_levels(
    sites: DataFrame, cell_size: float, group_cols: Sequence[str]
) -> Iterator[StagedDataFrame]:
    """Yield index levels keyed by `cell`: child bounding boxes for dense cells, individual sites for the rest.

    A site is a zero-size box, so it is never expanded. Only sites in dense cells are passed to the next level.
    """
    key_cols = [*group_cols, "cell"]
    box_cols = [col(axis).alias(name) for name, axis in zip(BOX.columns(), 2 * AXES)]
    sites = sites.select(*group_cols, *AXES, "weight", cell_of(cell_size).alias("cell"))
    while cell_size > _MIN_CELL_SIZE_KM:
        dense_cells = stage(
            sites.groupBy(*key_cols)
            .count()
            .filter(col("count") > _get_sites_per_cell(sites))
        )
        if not dense_cells.n_rows:
            break
        cell_size /= _SPLITS_PER_AXIS
        dense_sites = checkpoint(
            lookup_join(sites, dense_cells, key_cols, "semi").withColumn(
                "inner_cell", cell_of(cell_size)
            )
        )
        boxes = dense_sites.groupBy(*key_cols, "inner_cell").agg(
            *BOX.bounds(), F.sum("weight").alias("weight")
        )
        sparse_sites = lookup_join(sites, dense_cells, key_cols, "anti").select(
            *key_cols, *box_cols, "weight"
        )
        yield stage(boxes.unionByName(sparse_sites, allowMissingColumns=True))
        sites = dense_sites.drop("cell").withColumnRenamed("inner_cell", "cell")
    yield stage(sites.select(*key_cols, *box_cols, "weight"))


def _build_spatial_index(
    sites: DataFrame, cell_size: float
) -> tuple[list[StagedDataFrame], StagedDataFrame]:
    """Subdivide the grid while any cell is dense, returning each level's boxes and the sites keyed by leaf cell.

    Each bounding box is keyed by its parent `cell` and stores its own cell in `inner_cell`.
    """
    max_sites = _get_sites_per_cell(sites)
    has_dense_cells = (
        not sites.groupBy(cell_of(cell_size))
        .count()
        .filter(col("count") > max_sites)
        .isEmpty()
    )
    levels = []
    while has_dense_cells and cell_size > _MIN_CELL_SIZE_KM:
        parent_cell = cell_of(cell_size).alias("cell")
        cell_size /= _SPLITS_PER_AXIS
        boxes = sites.groupBy(parent_cell, cell_of(cell_size).alias("inner_cell")).agg(
            count("*").alias("n_sites"), *BOX.bounds()
        )
        levels.append(stage(boxes, fullest=F.max("n_sites")))
        has_dense_cells = levels[-1].measures["fullest"] > max_sites
    points = sites.withColumn("cell", cell_of(cell_size))
    return levels, stage(
        points.withColumnsRenamed({axis: _SITE.low.format(axis) for axis in AXES})
    )


def _get_sites_per_cell(sites: DataFrame) -> int:
    return int(
        sites.sparkSession.conf.get(SITES_PER_CELL_CONF, str(DEFAULT_SITES_PER_CELL))
    )
