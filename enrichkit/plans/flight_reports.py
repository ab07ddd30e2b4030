"""Reports over current flights: routes, airlines, days, delays and the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichkit.operators import current as cur
from enrichkit.operators import airports, flight_stats, journeys, routes, weather
from enrichkit.plans.flights import current_flights, current_flights_both
from enrichkit.session import stored
from enrichkit.sources import read_table


def _br(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    # Reports read only the columns they use (plus any ``extra``) from the feed.
    return current_flights(spark, base_dir, "br", cur.REPORT_COLUMNS + list(extra))


def disruption_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.disruption_by_route(_br(spark, base_dir))


def disruption_by_airline_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.disruption_by_airline_month(_br(spark, base_dir))


def top_disrupted_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.top_disrupted_routes(_br(spark, base_dir), 10)


def departure_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.departure_delay_percentiles(_br(spark, base_dir))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.approx_delay_quantiles(_br(spark, base_dir))


def daily_disruption_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.daily_disruption_series(_br(spark, base_dir))


def disruption_spike_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.disruption_spike_days(_br(spark, base_dir))


def airline_on_time_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.airline_on_time_rank(_br(spark, base_dir))


def flight_delay_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.flight_delay_minutes(_br(spark, base_dir))


def cancellation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.cancellation_reasons(_br(spark, base_dir, "justificativa"))


def cross_market_daily_disruptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_stats.daily_market_disruptions(current_flights_both(spark, base_dir, cur.REPORT_COLUMNS))


def route_reachability(spark: SparkSession, base_dir: str, start: str = "SBGR", first_day: str = "2024-01-01", last_day: str = "2024-01-31") -> DataFrame:
    """Fewest legs from ``start`` over routes flown (not cancelled) in the given days, both markets."""
    edges = routes.flown_edges(current_flights_both(spark, base_dir, cur.REPORT_COLUMNS), first_day, last_day)
    return routes.reachability(edges, start)


def connection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.connection_counts(_br(spark, base_dir))


def missed_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per two-leg connection: how often a late first flight made passengers miss the second."""
    return routes.missed_connections(_br(spark, base_dir))


def rebooking_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next flight that flew on the route of each cancelled one, and the wait for it."""
    return routes.rebooking_options(current_flights_both(spark, base_dir, cur.REPORT_COLUMNS))


def flight_times_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flights of both markets on one time line."""
    current = current_flights_both(spark, base_dir, cur.REPORT_COLUMNS)
    return airports.flight_times_utc(current, read_table(spark, base_dir, "airports"))


def weather_disruption_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disruption rate and forecast weather per origin airport and day; pool it with ``disruption_by_rain``."""
    daily = weather.build_daily_weather(read_table(spark, base_dir, "airport_weather_fetches"))
    current = current_flights_both(spark, base_dir, cur.REPORT_COLUMNS)
    return airports.weather_disruption(current, read_table(spark, base_dir, "airports"), daily)


def earliest_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon travellers of customer requests can reach their destination, with connections and by a single flight."""
    flights = current_flights_both(spark, base_dir, cur.REPORT_COLUMNS)
    return journeys.earliest_arrivals(flights, read_table(spark, base_dir, "airports"), read_table(spark, base_dir, "customer_requests"))


def moving_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure-delay percentiles per origin over the last 30 days, from stored daily summaries."""
    return flight_stats.moving_delay_percentiles(stored(flight_stats.delay_summaries(_br(spark, base_dir)), "delay-summaries"))


def airports_disrupted_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of airports that tend to have unusually many disrupted flights on the same days."""
    current = current_flights_both(spark, base_dir, cur.REPORT_COLUMNS)
    return airports.disrupted_together(stored(flight_stats.daily_disruptions(current), "daily-disruptions"))
