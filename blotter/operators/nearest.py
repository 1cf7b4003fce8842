"""Nearest-neighbour joins from locations to sites, with no distance limit.

Up to `MAX_BRUTE_FORCE_SITES` sites are embedded in the query plan as a constant array and searched by
brute force for each row. Larger inputs use the grid search in `neighbours`. The first column of `sites`
is the site ID, and ties are broken by the lowest ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    from_json,
    get,
    least,
    lit,
    nanvl,
    size,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from blotter.functions.geometry import (
    ECCENTRICITY_SQUARED,
    EQUATOR_RADIUS_KM,
    chord_to_arc,
    to_ellipsoid_xyz,
)
from blotter.operators.bounded import collect_if_small
from blotter.operators.cells import AXES, length
from blotter.operators.columns import with_columns_once
from blotter.operators.geodesic import with_geodesic_distance
from blotter.operators.neighbours import join_nearest_within_radius
from blotter.operators.ranking import first_per_group

MAX_BRUTE_FORCE_SITES = 256

_UNBOUNDED_RADIUS_KM = 4 * EQUATOR_RADIUS_KM
_MIN_CURVATURE_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - ECCENTRICITY_SQUARED)


def join_nearest_euclidean(
    locations: DataFrame,
    sites: DataFrame,
    key_cols: Sequence[str],
    few_sites: int = MAX_BRUTE_FORCE_SITES,
) -> DataFrame:
    """Join each location, identified by `key_cols`, to the nearest site by Euclidean distance in x, y and z."""
    chords_df = _with_chords(locations, sites, few_sites)
    if chords_df is None:
        candidates = join_nearest_within_radius(
            locations, sites, key_cols, _UNBOUNDED_RADIUS_KM
        )
        return first_per_group(candidates, key_cols, ["chord", sites.columns[0]]).drop(
            "chord"
        )
    nearest_index = "int(array_position(_chords, array_min(_chords)))"
    return chords_df.selectExpr(
        *locations.columns, f"inline(slice(_sites, {nearest_index}, 1))"
    )


def join_nearest_geodesic(
    locations: DataFrame,
    sites: DataFrame,
    key_cols: Sequence[str],
    site_coord_cols: tuple[str, str],
    top: int = 1,
    few_sites: int = MAX_BRUTE_FORCE_SITES,
) -> DataFrame:
    """Join each location (lat, lon) to its `top` nearest sites; adds `distance_km` and `ranking`.

    Chord distances are cheap and prune nearly every site, so the geodesic distance is computed only
    for the remaining candidates. Locations already grouped by `key_cols` are not shuffled again.
    """
    probes = with_columns_once(locations, to_ellipsoid_xyz())
    site_points = sites.withColumns(to_ellipsoid_xyz(*site_coord_cols))
    chords_df = _with_chords(probes, site_points, few_sites)
    if chords_df is None:
        candidates = join_nearest_within_radius(
            probes,
            site_points,
            key_cols,
            _UNBOUNDED_RADIUS_KM,
            top,
            _geodesic_upper_bound,
        )
    else:
        kth_chord = get(sort_array("_chords"), least(lit(top), size("_chords")) - 1)
        candidates = chords_df.withColumn(
            "_bound", _geodesic_upper_bound(kth_chord)
        ).selectExpr(
            *locations.columns,
            "inline(filter(_sites, (site, index) -> _chords[index] <= _bound))",
        )
    candidates = candidates.select(*locations.columns, *sites.columns)
    distances_df = with_geodesic_distance(
        candidates, "distance_km", ("lat", "lon"), site_coord_cols
    )
    # Aggregate each location's few candidates, since a window over floating-point keys would add a shuffle.
    sorted_candidates = sort_array(collect_list(struct("distance_km", *sites.columns)))
    return (
        distances_df.groupBy(*locations.columns)
        .agg(F.slice(sorted_candidates, 1, top).alias("_nearest"))
        .selectExpr("*", "posexplode(_nearest) AS (_position, _site)")
        .selectExpr(*locations.columns, "_site.*", "_position + 1 AS ranking")
        .select(*distances_df.columns, "ranking")
    )


def _with_chords(
    locations: DataFrame, sites: DataFrame, few_sites: int
) -> DataFrame | None:
    """Add the arrays `_sites` and `_chords`, ordered by site ID. Return None if the site count exceeds `few_sites`."""
    site_rows = collect_if_small(
        sites.select(sites.columns[0], to_json(struct("*"))), few_sites
    )
    if site_rows is None:
        return None
    sites_json = lit(f"[{','.join(site for _, site in sorted(site_rows))}]")
    positions = from_json(sites_json, "array<struct<x: double, y: double, z: double>>")
    attributes = from_json(sites_json, ArrayType(sites.drop(*AXES).schema))
    chords_expr = f"transform(_positions, site -> {length(f'site.{axis} - {axis}' for axis in AXES)}) AS _chords"
    return locations.withColumns(
        {"_positions": positions, "_sites": attributes}
    ).selectExpr("*", chords_expr)


def _geodesic_upper_bound(chord: Column) -> Column:
    """Bound the geodesic distance, which lies between its chord and the arc at the ellipsoid's maximum curvature."""
    return (
        nanvl(chord_to_arc(chord, _MIN_CURVATURE_RADIUS_KM), lit(_UNBOUNDED_RADIUS_KM))
        + 1e-9
    )
