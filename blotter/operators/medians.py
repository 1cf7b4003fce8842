"""Compute the geometric median of each group of weighted 2D points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from blotter.operators.joins import lookup_join
from blotter.operators.ranking import first_per_group
from blotter.operators.unions import union_tables
from blotter.scratch import StagedDataFrame, stage

MAX_ITERATIONS = 200

# The relative optimality gap of the mean distance is at most twice its gradient norm.
_GRADIENT_TOLERANCE = 1e-8
_IMPROVEMENT_TOLERANCE = 1e-13
_DISTANCE_TOLERANCE = 1e-9


def geometric_medians(points: DataFrame, group_col: str) -> DataFrame:
    """Return each group's median x, y, total `weight` and `mean_distance` from points (group_col, x, y, weight).

    Each iteration updates all groups in one aggregation over `points`, so checkpoint it first. An iteration
    keeps the best of several candidates: a Weiszfeld step, which guarantees descent; a Newton step, which
    converges quickly; and the point with the highest weight-to-distance ratio, which is often the median.
    """
    centroids = points.groupBy(group_col).agg(
        expr(
            "array(struct(sum(weight * x) / sum(weight) AS cx, sum(weight * y) / sum(weight) AS cy)) AS trials"
        ),
        lit(float("inf")).alias("to_beat"),
    )
    state = stage(centroids)
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        best_df = first_per_group(
            _evaluate_objective(points, state, group_col),
            [group_col],
            ["cost", "cx", "cy"],
        )
        state = stage(
            _with_next_candidates(best_df, group_col), unsettled=count("trials")
        )
        converged_dfs.append(state.frame.filter("trials IS NULL"))
        if not state.measures["unsettled"]:
            return union_tables(converged_dfs).selectExpr(
                group_col,
                "best_x AS x",
                "best_y AS y",
                "total AS weight",
                "to_beat / total AS mean_distance",
            )
    raise RuntimeError(
        f"Some geometric medians did not settle in {MAX_ITERATIONS} passes."
    )


def _evaluate_objective(
    points: DataFrame, state: StagedDataFrame, group_col: str
) -> DataFrame:
    """Compute the weighted sum of distances, its negative gradient and its Hessian at each candidate position."""
    return (
        lookup_join(points, state, [group_col])
        .selectExpr(group_col, "x", "y", "weight", "to_beat", "inline(trials)")
        .selectExpr(
            "*", "x - cx AS dx", "y - cy AS dy", "hypot(x - cx, y - cy) AS distance"
        )
        .selectExpr(
            "*",
            f"if(distance > {_DISTANCE_TOLERANCE}, weight / distance, 0) AS pull",
            f"if(distance > {_DISTANCE_TOLERANCE}, weight / (distance * distance * distance), 0) AS bend",
        )
        .groupBy(group_col, "cx", "cy", "to_beat")
        .agg(
            expr("sum(weight) AS total"),
            expr("sum(weight * distance) AS cost"),
            expr(f"sum(if(distance > {_DISTANCE_TOLERANCE}, 0, weight)) AS held"),
            expr("sum(pull) AS total_pull"),
            expr("sum(pull * dx) AS gx"),
            expr("sum(pull * dy) AS gy"),
            expr("sum(bend * dy * dy) AS hxx"),
            expr("sum(bend * dx * dx) AS hyy"),
            expr("-sum(bend * dx * dy) AS hxy"),
            expr("max_by(x, pull) AS anchor_x"),
            expr("max_by(y, pull) AS anchor_y"),
        )
    )


def _with_next_candidates(best_df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's state with its next candidate positions, or null if the group has converged."""

    def build_candidate(dx: str, dy: str, step_size: str) -> str:
        return f"struct(cx + {step_size} * {dx} AS cx, cy + {step_size} * {dy} AS cy)"

    candidates = [
        *(
            build_candidate("gx", "gy", f"{multiplier} * free / total_pull")
            for multiplier in (1, 4, 32)
        ),
        *(
            build_candidate("newton_x", "newton_y", f"{damping}D")
            for damping in (1.0, 0.4, 0.1)
        ),
        build_candidate("gx", "gy", "free * line_step"),
        "struct(anchor_x AS cx, anchor_y AS cy)",
    ]
    not_converged = f"free * hypot(gx, gy) / total > {_GRADIENT_TOLERANCE} AND cost < to_beat * (1 - {_IMPROVEMENT_TOLERANCE})"
    return best_df.selectExpr(
        "*",
        # Reduce the gradient norm by the weight of points that coincide with the estimate (Vardi and Zhang, 2000).
        "greatest(0, 1 - try_divide(held, hypot(gx, gy))) AS free",
        "zeroifnull(try_divide(hyy * gx - hxy * gy, hxx * hyy - hxy * hxy)) AS newton_x",
        "zeroifnull(try_divide(hxx * gy - hxy * gx, hxx * hyy - hxy * hxy)) AS newton_y",
        "zeroifnull(try_divide(gx * gx + gy * gy, hxx * gx * gx + 2 * hxy * gx * gy + hyy * gy * gy)) AS line_step",
    ).selectExpr(
        group_col,
        "cx AS best_x",
        "cy AS best_y",
        "total",
        "cost AS to_beat",
        f"if({not_converged}, array_distinct(array({', '.join(candidates)})), NULL) AS trials",
    )
