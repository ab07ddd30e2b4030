"""Route-network questions: reachability, two-leg connections and rebooking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.flights import airport, is_cancelled, wall_micros
from enrichkit.session import stored


def flown_edges(current: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct directed (src, dst) pairs of non-cancelled flights departing in [first_day, last_day]."""
    dep_day = F.to_date("partida_prevista")
    return (
        current.where(
            ~is_cancelled()
            & F.col("sigla_icao_aeroporto_destino").isNotNull()
            & dep_day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        )
        .select(airport("sigla_icao_aeroporto_origem").alias("src"), airport("sigla_icao_aeroporto_destino").alias("dst"))
        .distinct()
    )


def reachability(edges: DataFrame, start: str, max_legs: int | None = None) -> DataFrame:
    """Fewest legs from ``start`` to every reachable airport (breadth-first search).

    Each round joins the newest frontier with the edge list and removes the
    airports already reached.  The number of rounds is the network's
    eccentricity from ``start``; each frontier is written to the session's shared
    folder, so no round computes an earlier one again.
    """
    spark = edges.sparkSession
    edges = stored(edges.select("src", "dst").distinct(), "route-edges")
    reached = spark.range(1).select(F.lit(start).alias("airport"), F.lit(0).alias("legs"))
    frontier = reached
    legs = 0
    while max_legs is None or legs < max_legs:
        legs += 1
        step = stored(
            frontier.join(edges, frontier["airport"] == edges["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(legs).alias("legs")),
            "reached-airports",
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached


def connection_counts(current: DataFrame, min_minutes: int = 45, max_minutes: int = 240) -> DataFrame:
    """Two-leg connections per (origin, via, destination).

    A connection is a first flight into ``via`` and a second flight out of it
    whose scheduled departure lies between the first's scheduled arrival plus
    ``min_minutes`` and plus ``max_minutes``, both inclusive, not returning to
    the first flight's origin.

    Pairs of flights are never listed; see :func:`_pairs_at_airport`.
    """
    legs = stored(_legs(current).drop("real_dep_us", "real_arr_us"), "connecting-legs")
    return _connecting(legs, legs, min_minutes, max_minutes).select("origin", "via", "destination", "connections")


def missed_connections(current: DataFrame, min_minutes: int = 45, max_minutes: int = 240) -> DataFrame:
    """Of the planned two-leg connections, those that a late first flight broke, per (origin, via, destination).

    Only pairs whose actual arrival and departure are both known count.  A
    passenger misses the second flight if it left less than ``min_minutes``
    after the first came in.
    """
    legs = stored(_legs(current), "connecting-legs")
    counts = _connecting(legs.where("real_arr_us IS NOT NULL"), legs.where("real_dep_us IS NOT NULL"), min_minutes, max_minutes)
    return counts.withColumn("missed_share", F.col("missed") / F.col("connections"))


def _legs(current: DataFrame) -> DataFrame:
    """Flights that can be part of a connection, with planned and actual times in microseconds."""
    return current.where(
        ~is_cancelled()
        & F.col("sigla_icao_aeroporto_origem").isNotNull()
        & F.col("sigla_icao_aeroporto_destino").isNotNull()
        & F.col("partida_prevista").isNotNull()
        & F.col("chegada_prevista").isNotNull()
    ).select(
        airport("sigla_icao_aeroporto_origem").alias("o"),
        airport("sigla_icao_aeroporto_destino").alias("d"),
        wall_micros("partida_prevista").alias("dep_us"),
        wall_micros("chegada_prevista").alias("arr_us"),
        wall_micros("partida_real").alias("real_dep_us"),
        wall_micros("chegada_real").alias("real_arr_us"),
    )


def _connecting(arrivals: DataFrame, departures: DataFrame, min_minutes: int, max_minutes: int) -> DataFrame:
    """Pairs of an arrival and a departure planned ``min_minutes`` to ``max_minutes`` later, and how many were missed.

    An airport's departures of one day meet the arrivals whose passengers
    could take them.  Without actual times no pair counts as missed.
    """
    minute_us, day_us = 60_000_000, 86_400_000_000
    lo, hi = (F.col("arr_us") + m * minute_us for m in (min_minutes, max_minutes))
    ready = F.col("real_arr_us") + min_minutes * minute_us if "real_arr_us" in arrivals.columns else F.lit(None).cast("long")
    left = F.col("real_dep_us") if "real_dep_us" in departures.columns else F.lit(None).cast("long")
    arrivals = arrivals.select(F.col("o").alias("origin"), F.col("d").alias("via"), lo.alias("lo"), hi.alias("hi"), ready.alias("ready"))
    arrivals = arrivals.withColumn("day", F.explode(F.sequence(F.floor(F.col("lo") / day_us), F.floor(F.col("hi") / day_us))))
    departures = departures.select(
        F.col("o").alias("via"), F.col("d").alias("destination"), "dep_us", left.alias("left"), F.floor(F.col("dep_us") / day_us).alias("day")
    )
    pairs = arrivals.groupBy("via", "day").cogroup(departures.groupBy("via", "day")).applyInPandas(
        _pairs_at_airport, "origin string, via string, destination string, connections long, missed long"
    )
    return pairs.groupBy("origin", "via", "destination").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))


def _pairs_at_airport(arrivals: pd.DataFrame, departures: pd.DataFrame) -> pd.DataFrame:
    """Count pairs with ``lo <= dep_us <= hi``, and those with ``left < ready`` among them, per origin and destination.

    In order of ``dep_us`` an arrival's departures are a range, the difference
    of two runs from the start.  A run is made of blocks whose sizes are
    powers of two; in each block, ordered by ``left``, the missed departures come
    first.  So the work grows with the flights, not with their pairs.
    """
    columns = ["origin", "via", "destination", "connections", "missed"]
    if arrivals.empty or departures.empty:
        return pd.DataFrame(columns=columns)
    departures = departures.sort_values("dep_us")
    origin, origins = pd.factorize(arrivals["origin"])
    destination, destinations = pd.factorize(departures["destination"])
    n = len(departures)

    def counts(order: np.ndarray, who: np.ndarray, start: np.ndarray, stop: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Per origin and destination: departures at the places from start to stop of ``order``, summed over arrivals."""
        seen = np.zeros((n + 1, len(destinations)))
        seen[np.arange(1, n + 1), destination[order]] = 1
        places = np.concatenate([who * (n + 1) + stop, who * (n + 1) + start])
        ends = np.bincount(places, np.concatenate([sign, -sign]), len(origins) * (n + 1))
        return ends.reshape(len(origins), n + 1) @ seen.cumsum(axis=0)  # whole numbers far below 2**53: exact

    first = departures["dep_us"].searchsorted(arrivals["lo"], "left")
    last = departures["dep_us"].searchsorted(arrivals["hi"], "right")
    connections = counts(np.arange(n), origin, first, last, np.ones(len(origin)))
    missed = np.zeros_like(connections)
    if arrivals["ready"].notna().all() and departures["left"].notna().all():
        by_left = np.argsort(departures["left"].to_numpy(), kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[by_left] = np.arange(n)
        gone = np.tile(departures["left"].to_numpy()[by_left].searchsorted(arrivals["ready"], "left"), 2)
        who, run, sign = np.tile(origin, 2), np.concatenate([last, first]), np.repeat([1.0, -1.0], len(origin))
        for level in range(n.bit_length()):
            has = (run >> level) & 1 == 1
            block = (run[has] >> level) - 1
            key = (np.arange(n) >> level) * (n + 1) + rank
            order = np.argsort(key)
            stop = key[order].searchsorted(block * (n + 1) + gone[has], "left")
            missed += counts(order, who[has], block << level, stop, sign[has])
    o, d = np.nonzero(connections)
    found = pd.DataFrame({
        "origin": origins[o], "via": arrivals["via"].iloc[0], "destination": destinations[d],
        "connections": connections[o, d].astype("int64"), "missed": missed[o, d].astype("int64"),
    })
    return found[found["origin"] != found["destination"]]


def rebooking_options(current: DataFrame) -> DataFrame:
    """For every cancelled flight, the next flight on its route that was not cancelled.

    ``current`` has a ``market`` column; flights of all markets and airlines
    count.  Equal departures go by airline, number and market.  The next
    flight is looked up within the route's day, and then among the first
    flights of its later days, so that a busy route is spread over its days.
    """
    option = F.struct("partida_prevista", "airline_code", "numero_voo", "market")
    flights = stored(
        current.select(
            "market", "airline_code", "numero_voo", "partida_prevista",
            airport("sigla_icao_aeroporto_origem").alias("o"), airport("sigla_icao_aeroporto_destino").alias("d"),
            F.to_date("partida_prevista").alias("day"), is_cancelled().alias("cancelled"),
        ),
        "route-flights",
    )
    routed = flights.where("o IS NOT NULL AND d IS NOT NULL").withColumn("option", F.when(~F.col("cancelled"), option))
    # From the last flight of the day backwards, all flights that leave later are already seen.
    later = Window.partitionBy("o", "d", "day").orderBy(-wall_micros("partida_prevista")).rangeBetween(Window.unboundedPreceding, -1)
    today = routed.withColumn("today", F.min("option").over(later)).where("cancelled")
    later_days = Window.partitionBy("o", "d").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = routed.groupBy("o", "d", "day").agg(F.min("option").alias("first"))
    days = days.select("o", "d", "day", F.min("first").over(later_days).alias("another_day"))
    found = today.join(days, ["o", "d", "day"]).withColumn("next", F.coalesce("today", "another_day"))
    unrouted = flights.where("cancelled AND (o IS NULL OR d IS NULL)")
    wait = (wall_micros("next_partida_prevista") - wall_micros("partida_prevista")) / F.lit(60_000_000.0)
    return found.unionByName(unrouted, allowMissingColumns=True).select(
        "market", "airline_code", "numero_voo", "partida_prevista",
        *[F.col(f"next.{c}").alias(f"next_{c}") for c in ("market", "airline_code", "numero_voo", "partida_prevista")],
    ).withColumn("wait_minutes", wait)
