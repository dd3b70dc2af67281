"""Grid cells of a fixed latitude/longitude step.

A point falls in cell ``"A,B"`` with ``A = lat / lat_step`` and
``B = lon / lon_step`` computed in double arithmetic and truncated toward zero.
Truncation (not floor) makes cell 0 twice as wide as the others and keeps
negative coordinates symmetric; doubles (not decimals) decide points on a cell
edge.  Quotients beyond the integer range saturate at its ends, and
not-a-number gives 0, so no point ever fails the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Munich's cell size, roughly 1 km by 1 km at latitude 48 degrees.
MUNICH_LAT_STEP = 0.009
MUNICH_LON_STEP = 0.0134

EARTH_RADIUS_KM = 6371.0

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def bucket(coordinate: Column | str, step) -> Column:
    """Truncated, saturated ``coordinate / step`` as INT."""
    q = _as_column(coordinate) / _as_column(step)
    safe = F.when(F.isnan(q), F.lit(0.0)).otherwise(F.least(F.greatest(q, F.lit(_INT_MIN)), F.lit(_INT_MAX)))
    return F.when(q.isNull(), F.lit(None).cast("int")).otherwise(safe.cast("int"))


def cell_key(lat_bucket: Column | str, lon_bucket: Column | str) -> Column:
    """``"A,B"`` text of two buckets; NULL when either is NULL (an unknown step)."""
    return F.concat(_as_column(lat_bucket).cast("string"), F.lit(","), _as_column(lon_bucket).cast("string"))


def cell_of(lat: Column | str, lon: Column | str, lat_step=MUNICH_LAT_STEP, lon_step=MUNICH_LON_STEP) -> Column:
    """``"A,B"`` cell text of a point."""
    return cell_key(bucket(lat, lat_step), bucket(lon, lon_step))


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance in kilometres between two positions in degrees, on a sphere."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.sin((a - b) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin((F.radians(lon_a) - F.radians(lon_b)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cell_lat_bucket(cell: Column | str) -> Column:
    """The integer latitude bucket of a cell text."""
    return F.split(_as_column(cell), ",").getItem(0).cast("int")


def cell_lon_bucket(cell: Column | str) -> Column:
    """The integer longitude bucket of a cell text."""
    return F.split(_as_column(cell), ",").getItem(1).cast("int")
