"""Places within a few kilometres of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
DELIVERY_KM = 5.0


def _cube(size: float) -> Column:
    """The cube of edge ``size`` km that holds a point of the globe, as (x, y, z)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(F.lit(EARTH_KM / size) * v).alias(k) for k, v in axes.items()])


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance; the haversine form is exact for near points and 0 for equal ones."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2), 2))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_places(places: DataFrame, km: float = DELIVERY_KM) -> DataFrame:
    """(locality_id, near_id, distance_km) for places at most ``km`` apart, each with itself too.

    ``places`` has locality_id, latitude and longitude; null, NaN and impossible
    coordinates have no place.  Points are put into cubes with edges of ``km``,
    so only those in adjacent cubes meet.  Cubes, unlike a grid of degrees, are
    of one size everywhere and know no date line and no poles.
    """
    located = places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "locality_id", "latitude", "longitude", _cube(km).alias("cube"))
    steps = F.array(*[F.struct(*[F.lit(d).alias(k) for k, d in zip("xyz", (i, j, k))])
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    reached = located.withColumn("step", F.explode(steps)).withColumn("cube", F.struct(
        *[(F.col(f"cube.{k}") + F.col(f"step.{k}")).alias(k) for k in "xyz"])).drop("step")
    return (reached.alias("a").join(located.alias("b"), F.col("a.cube") == F.col("b.cube"))
            .select(F.col("a.locality_id").alias("locality_id"), F.col("b.locality_id").alias("near_id"),
                    _distance_km("a", "b").alias("distance_km"))
            .where(F.col("distance_km") <= km))


def outlets_near_localities(localities: DataFrame, outlets: DataFrame, km: float = DELIVERY_KM) -> DataFrame:
    """The open ``outlets`` within ``km`` of each locality.

    An outlet lies where its locality does, so only localities are compared.
    """
    at = outlets.where("is_open").select(F.col("locality_id").alias("near_id"), "outlet_id")
    return near_places(localities, km).join(at, "near_id").select("locality_id", "outlet_id", "distance_km")


# Reference SQL: every locality against every outlet, given the current outlets.
def _nearby_sql() -> str:
    from thali.operators.outlets import CURRENT_OUTLETS_SQL
    return f"""
WITH current_outlets AS ({CURRENT_OUTLETS_SQL}),
places AS (SELECT * FROM localities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
apart AS (
  SELECT a.locality_id, b.locality_id AS near_id,
         2 * {EARTH_KM} * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM places a CROSS JOIN places b)
SELECT apart.locality_id, o.outlet_id, distance_km
FROM apart JOIN current_outlets o ON o.locality_id = near_id
WHERE o.is_open AND distance_km <= {DELIVERY_KM}"""


OUTLETS_NEAR_LOCALITIES_SQL = _nearby_sql()
