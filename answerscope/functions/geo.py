"""Great-circle geometry on a sphere, as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0088


def _col(c: Column | str | float) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """The point as x, y, z on the unit sphere."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere matching a great-circle distance of ``km``."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
