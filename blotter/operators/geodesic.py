"""WGS-84 geodesic distance using built-in Spark expressions, with no Python worker.

A geodesic maps to a great circle on an auxiliary sphere, where the longitude difference between its
endpoints is slightly larger than on the ellipsoid (Vincenty, 1975). Instead of iterating, that angle is
estimated in one step and the longitude residual is converted to distance by Clairaut's relation, giving
a relative error of about 1e-9. Only for nearly antipodal points, where the iteration is known not to
converge, is the angle taken from the astroid equation (Karney, 2013).

Each term is a named column that later terms refer to, so it is computed once per row. No term
loops, which keeps the whole calculation inside Spark's generated code.
"""

from typing import Literal

from pyspark.sql import DataFrame

from blotter.functions.geometry import (
    ECCENTRICITY_SQUARED,
    EQUATOR_RADIUS_KM,
    FLATTENING,
)

Unit = Literal["km", "mi"]

KM_PER_MILE = 1.609344
KM_PER_UNIT = {"km": 1.0, "mi": KM_PER_MILE}

_F = f"{FLATTENING}D"
_SECOND_ECCENTRICITY_SQUARED = f"{ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)}D"


def with_geodesic_distance(
    df: DataFrame,
    output_col: str,
    start: tuple[str, str],
    end: tuple[str, str],
    unit: Unit = "km",
) -> DataFrame:
    """Add `output_col` with the distance between two pairs of (latitude, longitude) columns.

    The distance is null if any coordinate is null or out of range.
    """
    terms = _geodesic_terms(*start, *end)
    term_exprs = (f"{formula} AS {term}" for term, formula in terms.items())
    return df.selectExpr(
        "*", *term_exprs, f"_km / {KM_PER_UNIT[unit]}D AS {output_col}"
    ).drop(*terms)


def _geodesic_terms(lat1: str, lon1: str, lat2: str, lon2: str) -> dict[str, str]:
    in_range = f"abs({lat1}) <= 90 AND abs({lat2}) <= 90 AND abs({lon1}) <= 180 AND abs({lon2}) <= 180"
    return {
        # The two points on the auxiliary sphere.
        "_u1": f"atan((1 - {_F}) * tan(radians({lat1})))",
        "_u2": f"atan((1 - {_F}) * tan(radians({lat2})))",
        "_lon": f"if({in_range}, radians(least(abs({lon2} - {lon1}), 360 - abs({lon2} - {lon1}))), NULL)",
        "_cosines": "cos(_u1) * cos(_u2)",
        "_lat_gap": "pow(sin((_u2 - _u1) / 2), 2)",
        # A millimetre offset breaks the tie between equally short geodesics at opposite latitudes.
        "_lat_sum": "pow(sin((_u2 + _u1) / 2), 2) + 1e-20",
        **_antipodal_terms(),
        # The great circle between the two points.
        "_angle": f"coalesce(pi() - (pi() - _lon) * _root / (1 + _root), _lon + {_longitude_correction('_lon')})",
        "_arc": _arc("_angle"),
        "_sin_heading": _sin_azimuth("_angle"),
        "_sin_arc": "sin(_arc)",
        "_cos_arc": "cos(_arc)",
        "_cos2_heading": "greatest(1 - _sin_heading * _sin_heading, 1e-30)",
        "_cos_mid": "greatest(-1, least(1, _cos_arc - 2 * (_lat_sum - _lat_gap) / _cos2_heading))",
        # The arc length on the ellipsoid, and the longitude residual at the endpoint.
        "_k": f"1 - 2 / (1 + sqrt(1 + {_SECOND_ECCENTRICITY_SQUARED} * _cos2_heading))",
        "_c": f"{_F} / 16 * _cos2_heading * (4 + {_F} * (4 - 3 * _cos2_heading))",
        "_length": f"(1 - {_F}) * (1 + _k * _k / 4) / (1 - _k) * (_arc - _k * (1 - 3 * _k * _k / 8)"
        " * _sin_arc * (_cos_mid + _k / 4 * _cos_arc * (2 * _cos_mid * _cos_mid - 1)))",
        "_miss": f"_lon - _angle + (1 - _c) * {_F} * _sin_heading * (_arc + _c * _sin_arc * _cos_mid)",
        "_km": f"{EQUATOR_RADIUS_KM}D * (_length + _sin_heading * _miss)",
    }


def _antipodal_terms() -> dict[str, str]:
    """Build terms that solve p / (1 + k)^2 + q / k^2 = 1 for the positive `_root` k, using its resolvent cubic.

    p and q are the squared east and north offsets from the antipode, in units of the maximum longitude
    correction. `_root` is null unless the points are nearly antipodal.
    """
    approx_offset = f"greatest(pi() - _lon - {_F} * pi() * sqrt(_cosines), 0)"
    approx_arc = f"(pi() - sqrt(4 * _lat_sum + _cosines * pow({approx_offset}, 2)))"
    scale = f"({_F} * {approx_arc} * _cosines + 1e-15)"
    r, s = "((_p + _q - 1) / 6)", "(_p * _q / 4)"
    base_term = f"({s} + pow({r}, 3))"
    discriminant = f"({s} * ({s} + 2 * pow({r}, 3)))"
    one_real_root = f"cbrt({base_term} + sqrt({discriminant})) + cbrt({base_term} - sqrt({discriminant}))"
    three_real_roots = f"2 * {r} * cos(atan2(sqrt(-{discriminant}), -{base_term}) / 3)"
    v = "sqrt(_cubic * _cubic + _q)"
    w = f"((_both - _q) / (2 * {v}))"
    return {
        "_p": f"if({_cos_squared_half_arc('_lon')} < 0.1D, _cosines * pow((pi() - _lon) / {scale}, 2), NULL)",
        "_q": f"4 * _lat_sum / pow({scale}, 2)",
        "_cubic": f"{r} + if({discriminant} >= 0, {one_real_root}, {three_real_roots})",
        "_both": f"if(_cubic < 0, _q / ({v} - _cubic), {v} + _cubic)",
        "_root": f"try_divide(_both, sqrt(_both + {w} * {w}) + {w})",
    }


def _sin_squared_half_arc(delta_lon: str) -> str:
    """Return SQL for the squared sine of half the arc between points `delta_lon` apart in longitude."""
    return f"(_lat_gap + _cosines * pow(sin({delta_lon} / 2), 2))"


def _cos_squared_half_arc(delta_lon: str) -> str:
    """Return SQL for the squared cosine of half the arc; 0 for antipodal points."""
    return f"(_lat_sum + _cosines * pow(cos({delta_lon} / 2), 2))"


def _arc(delta_lon: str) -> str:
    return f"(2 * atan2(sqrt({_sin_squared_half_arc(delta_lon)}), sqrt({_cos_squared_half_arc(delta_lon)})))"


def _sin_azimuth(delta_lon: str) -> str:
    """Return SQL for the sine of the great circle's azimuth at the equator; 0 for coincident points."""
    return f"(_cosines * sin({delta_lon}) / (2 * sqrt({_sin_squared_half_arc(delta_lon)} * {_cos_squared_half_arc(delta_lon)}) + 1e-300))"


def _longitude_correction(delta_lon: str) -> str:
    """Return SQL for longitude on the auxiliary sphere minus longitude on the ellipsoid, to first order."""
    return f"({_F} * {_sin_azimuth(delta_lon)} * {_arc(delta_lon)})"
