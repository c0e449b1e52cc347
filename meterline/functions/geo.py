"""Geographic column expressions: city quadrants and great-circle distance.

Both are built from native Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Centre of Manhattan used to split the city into four quadrants (longitude, latitude).
CENTRE_LONGITUDE = -73.98
CENTRE_LATITUDE = 40.75

# Every label a trip end can receive, in binary string order.
QUADRANT_LABELS = ("Invalid", "NE", "NW", "SE", "SW", "Unknown")

# Mean Earth radius in miles.
EARTH_RADIUS_MILES = 3959.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quadrant(longitude, latitude, lon0: float = CENTRE_LONGITUDE, lat0: float = CENTRE_LATITUDE) -> Column:
    """Quadrant label of one point.

    'Invalid' when either coordinate is exactly 0 (no GPS fix), tested first so (NULL, 0) is Invalid.
    Otherwise east means longitude > lon0 and north means latitude > lat0; points on a dividing line
    go west or south. A NULL coordinate without a zero matches no branch and gives 'Unknown'.
    """
    lon, lat = _col(longitude), _col(latitude)
    east, west = lon > lon0, lon <= lon0
    north, south = lat > lat0, lat <= lat0
    return (
        F.when((lon == 0) | (lat == 0), F.lit("Invalid"))
        .when(east & north, F.lit("NE"))
        .when(east & south, F.lit("SE"))
        .when(west & north, F.lit("NW"))
        .when(west & south, F.lit("SW"))
        .otherwise(F.lit("Unknown"))
    )


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles; NULL when any coordinate is NULL.

    Rounding can push the haversine term a just above 1, where asin gives NaN, so it is clamped.
    The clamp uses ``when`` rather than ``least`` because ``least`` skips NULLs and would turn a
    missing coordinate into half the globe.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    lam1, lam2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    a = F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) / 2), 2)
    a = F.when((a > 1) & ~F.isnan(a), F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))
