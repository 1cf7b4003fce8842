"""Cubic grid cells and bounding boxes over the columns x, y and z, shared by the neighbour searches."""

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

AXES = ("x", "y", "z")

# Pads the search radius by a micrometre, so floating-point error cannot exclude a boundary cell.
_MARGIN_KM = 1e-9


class Box(NamedTuple):
    """Column name templates for a bounding box's corners, with `{}` as the axis placeholder."""

    low: str
    high: str

    @classmethod
    def point(cls, template: str) -> "Box":
        """Return the degenerate bounding box of a single point."""
        return cls(template, template)

    def columns(self) -> list[str]:
        """Return all six column names."""
        return [corner.format(axis) for corner in self for axis in AXES]

    def bounds(self) -> list[Column]:
        """Return aggregate expressions that compute the bounding box of a group's points."""
        lower_bounds = [f"min({axis}) AS {self.low.format(axis)}" for axis in AXES]
        upper_bounds = [f"max({axis}) AS {self.high.format(axis)}" for axis in AXES]
        return [expr(bound) for bound in lower_bounds + upper_bounds]


POINT = Box.point("{}")
BOX = Box("{}_low", "{}_high")


def cell_of(cell_size: float) -> Column:
    """Return the grid cell containing the row's point."""
    return expr(
        f"struct({', '.join(f'floor({axis} / {cell_size}D) AS {axis}' for axis in AXES)})"
    )


def cell_size_for_radius(radius: float) -> float:
    """Return a cell size such that any two points in the same cell are within `radius` of each other."""
    return (radius - _MARGIN_KM) / math.sqrt(len(AXES))


def explode_nearby_cells(
    df: DataFrame, box: Box, radius: float, cell_size: float
) -> DataFrame:
    """Explode each row into one row per `cell` within `radius` of its bounding box along all axes."""
    exploded = df
    for axis in AXES:
        first_cell = (
            f"floor(({box.low.format(axis)} - {radius + _MARGIN_KM}D) / {cell_size}D)"
        )
        last_cell = (
            f"floor(({box.high.format(axis)} + {radius + _MARGIN_KM}D) / {cell_size}D)"
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS _{axis}"
        )
    return exploded.selectExpr(*df.columns, "struct(_x AS x, _y AS y, _z AS z) AS cell")


def min_box_distance(left: Box, right: Box) -> Column:
    """Return the distance between the closest points of two boxes."""
    if left.low == left.high and right.low == right.high:
        return expr(
            length(f"{a} - {c}" for a, _, c, _ in _box_bound_columns(left, right))
        )
    return expr(
        length(
            f"greatest({a} - {d}, {c} - {b}, 0D)"
            for a, b, c, d in _box_bound_columns(left, right)
        )
    )


def max_box_distance(left: Box, right: Box) -> Column:
    """Return the distance between the farthest points of two boxes."""
    return expr(
        length(
            f"greatest({b} - {c}, {d} - {a})"
            for a, b, c, d in _box_bound_columns(left, right)
        )
    )


def length(components: Iterable[str]) -> str:
    """Return SQL for the Euclidean norm of a vector."""
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def _box_bound_columns(left: Box, right: Box) -> list[list[str]]:
    return [[template.format(axis) for template in (*left, *right)] for axis in AXES]
