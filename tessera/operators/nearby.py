"""The nearest other place of the same kind, however far away.

Places are dealt into square cells. A place is compared with those in its own cell and the eight
around it; its nearest one is certain once it is closer than anything outside these cells can
be. The others go on to cells four times as wide. A place that goes on has nothing near it, so
only a few of them fit in one of the wider cells. So no round compares all pairs, not even where
many places lie close together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0088
#: Width of the first cells in degrees, about two metres, and of cells that hold everything.
FIRST_CELL, WHOLE = 2.0**-16, 256.0
#: Distances are compared in metres.
PLACES = 3


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    half = F.sin(F.radians(other_lat - lat) / 2) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(F.radians(other_lon - lon) / 2) ** 2
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half))), PLACES)


def _sure_within(lat: Column, cell: float) -> Column:
    """Nothing outside the nine cells around a place is nearer than this."""
    if cell >= 90:
        return F.lit(float("inf") if cell >= WHOLE else 0.0)
    return EARTH_KM * F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(F.lit(cell))))


def nearest_spots(spots: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each of ``spots`` (kind, lat, lon, id; each spot once) the id and distance of the nearest other of its kind.

    Ties go to the smallest id. Spots that are alone in their kind are left out. ``keep`` stores
    the result of a round. Spots on both sides of the 180th meridian count as far apart.
    """
    several = spots.groupBy("kind").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("kind")
    open_, found, cell = keep(spots.join(several, "kind", "left_semi")), [], FIRST_CELL
    while not open_.isEmpty():
        y, x = (F.floor(F.col(c) / cell) for c in ("lat", "lon"))
        around = F.array(*[F.struct((y + i).alias("y"), (x + j).alias("x")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        asked = open_.select("kind", "lat", "lon", F.explode(around).alias("cell")).select("kind", "lat", "lon", "cell.*")
        others = spots.select("kind", y.alias("y"), x.alias("x"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "id")
        pairs = asked.join(others, ["kind", "y", "x"]).where((F.col("lat") != F.col("_lat")) | (F.col("lon") != F.col("_lon")))
        apart = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        best = pairs.groupBy("kind", "lat", "lon").agg(F.min(F.struct(apart.alias("km"), "id")).alias("best"))
        tried = keep(open_.select("kind", "lat", "lon").join(best, ["kind", "lat", "lon"], "left"))
        sure = F.coalesce(F.col("best.km") + 10.0**-PLACES <= _sure_within(F.col("lat"), cell), F.lit(False))
        found.append(tried.where(sure))
        open_, cell = tried.where(~sure), cell * 4
    nothing = spots.limit(0).select("kind", "lat", "lon", F.struct(F.lit(0.0).alias("km"), "id").alias("best"))
    return reduce(DataFrame.unionByName, found, nothing)


def nearest_of_kind(places: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nearest other of ``places`` (id, kind, lat, lon; none null) of the same kind: id, kind, nearest_id, distance_km.

    Both are null for a place that is alone in its kind. Places on one spot are 0 km apart.
    """
    places = keep(places.select("id", "kind", "lat", "lon"))
    rank = F.row_number().over(Window.partitionBy("kind", "lat", "lon").orderBy("id"))
    spots = keep(
        places.withColumn("_rank", rank).where("_rank <= 2").groupBy("kind", "lat", "lon")
        .agg(F.min("id").alias("id"), F.max(F.when(F.col("_rank") == 2, F.col("id"))).alias("second"))
    )
    near = nearest_spots(spots.drop("second"), keep).select("kind", "lat", "lon", "best")
    known = spots.withColumnRenamed("id", "first").join(near, ["kind", "lat", "lon"], "left")
    own = F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    here = F.when(own.isNotNull(), F.struct(F.lit(0.0).alias("km"), own.alias("id")))
    return places.join(known, ["kind", "lat", "lon"]).withColumn("_best", F.least(here, "best")).select(
        "id", "kind", F.col("_best.id").alias("nearest_id"), F.col("_best.km").alias("distance_km")
    )
