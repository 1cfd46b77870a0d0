"""Coordinates: the country's bounding box and great-circle distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.columns import ColumnLike, col

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    lat_min: float
    lat_max: float
    lng_min: float
    lng_max: float

    def contains(self, lat: ColumnLike, lng: ColumnLike) -> Column:
        """Inside the box, edges included; a null coordinate is not inside."""
        return col(lat).between(self.lat_min, self.lat_max) & col(lng).between(self.lng_min, self.lng_max)

    def outside(self, lat: ColumnLike, lng: ColumnLike) -> Column:
        """Strictly beyond any edge; a null coordinate alone does not make a point outside."""
        la, ln = col(lat), col(lng)
        cond = (la < self.lat_min) | (la > self.lat_max) | (ln < self.lng_min) | (ln > self.lng_max)
        return F.coalesce(cond, F.lit(False))


# The country's box: latitude -34..6, longitude -74..-34.
COUNTRY_BOX = Box(lat_min=-34.0, lat_max=6.0, lng_min=-74.0, lng_max=-34.0)


def haversine_km(lat1: ColumnLike, lng1: ColumnLike, lat2: ColumnLike, lng2: ColumnLike) -> Column:
    """Great-circle distance in kilometres; null if any coordinate is null."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))
