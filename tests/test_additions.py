"""Searches as of their call and the nearest place, on small rows built here and against plain comparisons."""

import datetime as dt
import math
import random
from enrichkit.operators.nearest import nearest_place_weather
from enrichkit.sources.tables import FLIGHT_FEED

AT = lambda hour: dt.datetime(2024, 1, 10, hour, tzinfo=dt.timezone.utc)
DUE = dt.datetime(2024, 1, 12, 8)


def feed(spark, versions):
    rows = [(i, "AAA", "A", no, "SBGR", "G", DUE, None, to, "M", None, None, status, None, at) for i, no, to, status, at in versions]
    return spark.createDataFrame(rows, FLIGHT_FEED)


def great_circle(a, b):
    """The angle between two unit vectors, by another formula than the operator's."""
    u, v = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))] for p, q in (a, b))
    return 6371 * 2 * math.asin(min(1, math.dist(u, v) / 2))


def test_nearest_place_equals_a_search_of_all_places(spark):
    draw = random.Random(8)
    spot = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    near = lambda p, by: (max(-90.0, min(90.0, p[0] + draw.uniform(-by, by))), p[1] + draw.uniform(-by, by))
    poles = [(90.0, 0.0), (-90.0, 77.0), (89.99, 10.0), (0.0, 180.0), (0.0, -179.99), (10.0, 179.999)]
    places = {d: [spot() for _ in range(n)] + [near((10, 10), 0.01) for _ in range(n)] + extra for d, n, extra in ((1, 60, poles), (2, 0, [(5.0, 5.0)]), (3, 3, []))}
    asked = [(d, *p) for d in (1, 2, 3) for p in [spot() for _ in range(80)] + [near(q, 0.5) for q in poles] + [near((10, 10), 0.02) for _ in range(20)] + places[d]]
    rows = [(i, lat, lon, f"2024-01-0{d}") for i, (d, lat, lon) in enumerate(asked)]
    odd = [(9000, None, 1.0, "2024-01-01"), (9001, 91.0, 1.0, "2024-01-01"), (9002, 1.0, float("nan"), "2024-01-01"), (9003, 1.0, 1.0, "2024-01-09"), (9004, 1.0, 1.0, "x")]
    requests = spark.createDataFrame(rows + odd, "request_id long, latitude double, longitude double, travel_day string")
    daily = [("forecast", lat, lon, dt.date(2024, 1, d), None, 1.0, "yes") for d, own in places.items() for lat, lon in own]
    daily += [("history", 1.0, 1.0, dt.date(2024, 1, 1), 1.0, 1.0, "yes"), ("forecast", 95.0, 1.0, dt.date(2024, 1, 1), 1.0, 1.0, "yes")]
    columns = "service string, latitude double, longitude double, day date, temperature_in_celsius double, precipitation_mm double, precipitation string"
    found = {r["request_id"]: r for r in nearest_place_weather(requests, spark.createDataFrame(daily, columns)).collect()}
    assert len(found) == len(rows) + len(odd) and all(set(found[i][2:]) == {None} for i, *_ in odd)
    for i, (d, lat, lon) in enumerate(asked):
        r, best = found[i], min(great_circle((lat, lon), p) for p in places[d])
        assert abs(r["distance_km"] - best) < 1e-6
        assert abs(great_circle((lat, lon), (r["place_latitude"], r["place_longitude"])) - best) < 1e-6


def test_ties_go_to_the_least_latitude_then_longitude(spark):
    requests = spark.createDataFrame([(1, 0.0, 180.0, "2024-01-01"), (2, 90.0, 3.0, "2024-01-01")], "request_id long, latitude double, longitude double, travel_day string")
    day = dt.date(2024, 1, 1)
    daily = [("forecast", lat, lon, day, 1.0, 1.0, "yes") for lat, lon in [(1.0, 180.0), (-1.0, 180.0), (-1.0, -180.0), (90.0, 5.0), (90.0, -5.0)]]
    columns = "service string, latitude double, longitude double, day date, temperature_in_celsius double, precipitation_mm double, precipitation string"
    rows = nearest_place_weather(requests, spark.createDataFrame(daily, columns)).orderBy("request_id").collect()
    assert [tuple(r)[2:4] for r in rows] == [(-1.0, -180.0), (90.0, -5.0)] and rows[1]["distance_km"] == 0
