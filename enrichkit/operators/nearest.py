"""Weather of the nearest place, found through a grid over the globe.

Points are placed in space, on a sphere, where neither the poles nor the date
line is special, and space is cut into cubes of six sizes, each eight times the
edge of the one before.  The eight cubes around a point hold all places within
half an edge.  The smallest size at which these cubes hold any place bounds the
distance of the nearest one, and the next size is sure to hold it.  So a point is
compared with the places of eight cubes, and with all only where there are few
or the nearest is on another continent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.dates import strict_date
from enrichkit.session import stored

EARTH_RADIUS_KM = 6371.0
#: Edges are ``8 ** (size - 4)`` earth radii: about 1.6 km at first, more than the whole globe at last.
SIZES = 6
_WEATHER = ["temperature_in_celsius", "precipitation_mm", "precipitation"]


def _is_place(latitude: str, longitude: str) -> Column:
    finite = ~F.isnan(longitude) & (F.abs(longitude) < float("inf"))
    return F.coalesce((F.abs(latitude) <= 90) & finite, F.lit(False))


def _in_space(latitude: str, longitude: str) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cube(size: Column, places: list[Column]) -> Column:
    """One number for the cube of ``size`` at these places along the three axes."""
    number = size.cast("long")
    for place in places:
        number = number * 16384 + place.cast("long") + 8192
    return number


def _edge(size: Column) -> Column:
    return F.pow(F.lit(8.0), size - 4)


def _own_cubes(latitude: str, longitude: str) -> Column:
    """The cube of each size that holds the point."""
    return F.array(*[_cube(F.lit(s), [F.floor(x / _edge(F.lit(s))) for x in _in_space(latitude, longitude)]) for s in range(SIZES)])


def _cubes_around(size: Column, latitude: str, longitude: str) -> Column:
    """The eight cubes of ``size`` that hold all points within half an edge."""
    low = [F.floor(x / _edge(size) - 0.5) for x in _in_space(latitude, longitude)]
    return F.array(*[_cube(size, [low[0] + a, low[1] + b, low[2] + c]) for a in (0, 1) for b in (0, 1) for c in (0, 1)])


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """The great-circle distance, to a micrometre."""
    # A difference of whole turns is none.
    turn = F.radians(F.pmod(F.col(lon1) - F.col(lon2) + 180, F.lit(360.0)) - 180)
    rise = F.radians(F.col(lat1) - F.col(lat2))
    half = F.pow(F.sin(rise / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(turn / 2), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 9)


def nearest_place_weather(requests: DataFrame, daily: DataFrame, service: str = "forecast") -> DataFrame:
    """Each request with the weather of the nearest place that has any for its ``travel_day``, and that place's distance.

    On a tie the southernmost, then the westernmost place is taken.  Without
    coordinates, a day or a place for the day, place and weather are NULL.  Equal
    points are looked up once per day.
    """
    asked = requests.select("request_id", strict_date("travel_day").alias("day"), "latitude", "longitude")
    points = stored(asked.where(_is_place("latitude", "longitude") & F.col("day").isNotNull()).select("day", "latitude", "longitude").distinct(), "asked-points")
    places = daily.where((F.col("service") == service) & _is_place("latitude", "longitude"))
    places = places.select("day", F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"), *_WEATHER)
    places = stored(places.withColumn("cube", F.explode(_own_cubes("place_latitude", "place_longitude"))), "places-by-cube")

    sizes = F.explode(F.array(*map(F.lit, range(SIZES - 1)))).alias("size")
    around = points.select("*", sizes).select("*", F.explode(_cubes_around(F.col("size"), "latitude", "longitude")).alias("cube"))
    held = around.join(places.select("day", "cube").distinct(), ["day", "cube"]).groupBy("day", "latitude", "longitude").agg(F.min("size").alias("size"))
    sized = points.join(held, ["day", "latitude", "longitude"], "left").withColumn("size", F.coalesce(F.col("size") + 1, F.lit(SIZES - 1)))

    near = sized.withColumn("cube", F.explode(_cubes_around(F.col("size"), "latitude", "longitude"))).join(places, ["day", "cube"])
    distance = distance_km("latitude", "longitude", "place_latitude", "place_longitude").alias("distance_km")
    found = near.groupBy("day", "latitude", "longitude").agg(F.min(F.struct(distance, "place_latitude", "place_longitude", *_WEATHER)).alias("n"))
    return asked.join(stored(found, "nearest-places"), ["day", "latitude", "longitude"], "left").select(
        "request_id", "day", "n.place_latitude", "n.place_longitude", "n.distance_km", *[f"n.{c}" for c in _WEATHER]
    )
