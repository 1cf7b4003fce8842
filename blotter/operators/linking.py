"""Cluster points into connected components by proximity in space and, optionally, in time.

To avoid an edge per pair of points, space is divided into cells small enough that all points with the same
cell and date are within the radius of each other. Each such microcluster is one graph node (Gan and Tao, 2015).
A microcluster has a bounded number of neighbours regardless of data density, and one pair of points
within the radius is enough to connect two microclusters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from blotter.operators.cells import (
    AXES,
    BOX,
    POINT,
    Box,
    cell_of,
    min_box_distance,
    length,
    cell_size_for_radius,
    explode_nearby_cells,
)
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.operators.neighbours import sum_weights_within_radius
from blotter.scratch import checkpoint, stage

_SUBCELLS_PER_AXIS = 4
_OTHER_BOX = Box("other_{}_low", "other_{}_high")


def with_connected_component(
    points: DataFrame, radius: float, date_col: str | None = None, max_days: int = 0
) -> DataFrame:
    """Add `group_id`, which identifies the connected component of each point (x, y, z).

    Two points are linked if they are at most `radius` apart and, when `date_col` is given, at most
    `max_days` apart. `points` is read several times, so checkpoint it first.
    """
    cell_size = cell_size_for_radius(radius)
    keyed_df = points.withColumns(
        {
            "clump": cell_of(cell_size),
            "time": unix_date(date_col) if date_col else lit(0),
        }
    )
    microclusters = checkpoint(
        _build_microclusters(keyed_df, cell_size * _SUBCELLS_PER_AXIS)
    )
    members = lookup_join(
        keyed_df, microclusters.select("clump", "time", "node"), ["clump", "time"]
    )

    neighbours = _find_neighbouring_microclusters(
        microclusters, radius, cell_size * _SUBCELLS_PER_AXIS, max_days
    )
    neighbours = stage(neighbours, doubtful=count_if(~col("linked")))
    edges = neighbours.frame.filter("linked").select("a", "b")
    if neighbours.measures["doubtful"]:
        edges = edges.unionByName(
            _verify_candidate_edges(
                neighbours.frame.filter("NOT linked"), members, radius
            )
        )

    labelled_df = lookup_join(members, connected_components(edges), ["node"], "left")
    return labelled_df.select(
        *points.columns, coalesce("component", "node").alias("group_id")
    )


def _build_microclusters(points: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per microcluster, with its node ID, bounding box and extreme points along each axis."""
    extremes = ", ".join(
        f"{agg_fn}(struct(x, y, z), {axis})"
        for axis in AXES
        for agg_fn in ("min_by", "max_by")
    )
    return (
        points.groupBy("clump", "time", cell_of(cell_size).alias("cell"))
        .agg(
            *BOX.bounds(),
            expr(f"array_distinct(array({extremes})) AS rim"),
            count("*").alias("n_points"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_neighbouring_microclusters(
    microclusters: DataFrame, radius: float, cell_size: float, max_days: int
) -> DataFrame:
    """Return microcluster pairs (a, b) that are `linked` by their extreme points or may be linked by other points."""
    period_days = max_days + 1
    earlier_df = microclusters.drop("clump", "cell").withColumn(
        "period",
        expr(
            f"explode(sequence(floor(time / {period_days}), floor((time + {max_days}) / {period_days})))"
        ),
    )
    later_df = microclusters.selectExpr(
        "cell",
        f"floor(time / {period_days}) AS period",
        *(
            f"{name} AS other_{name}"
            for name in microclusters.drop("clump", "cell").columns
        ),
    )
    distance_expr = length(f"mine.{axis} - theirs.{axis}" for axis in AXES)
    return (
        lookup_join(
            explode_nearby_cells(earlier_df, BOX, radius, cell_size),
            later_df,
            ["cell", "period"],
        )
        .filter(
            f"other_time - time BETWEEN 0 AND {max_days} AND (time < other_time OR node < other_node)"
        )
        .filter(min_box_distance(BOX, _OTHER_BOX) <= radius)
        .withColumn(
            "linked",
            expr(
                f"exists(rim, mine -> exists(other_rim, theirs -> {distance_expr} <= {radius}D))"
            ),
        )
        .filter("linked OR size(rim) < n_points OR size(other_rim) < other_n_points")
        .selectExpr("node AS a", "other_node AS b", "linked", *_OTHER_BOX.columns())
    )


def _verify_candidate_edges(
    candidate_edges: DataFrame, members: DataFrame, radius: float
) -> DataFrame:
    """Verify edges with an exact radius search from the points of a near b's bounding box to the points of b."""
    probes = lookup_join(members.selectExpr("node AS a", *AXES), candidate_edges, ["a"])
    probes = probes.filter(min_box_distance(POINT, _OTHER_BOX) <= radius).select(
        "a", "b", *AXES
    )
    sites = lookup_join(
        members.selectExpr("node AS b", *AXES, "1 AS weight"),
        candidate_edges.select("b"),
        ["b"],
        "semi",
    )
    return (
        sum_weights_within_radius(probes, checkpoint(sites), radius, on=["b"])
        .select("a", "b")
        .distinct()
    )
