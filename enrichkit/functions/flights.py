"""Disruption tests and flight keys as Column expressions.

A flight is disrupted when its status is a cancellation or it left or arrived
more than two hours after schedule.  The three tests are independent: a NULL
disables only its own test, and exactly two hours late is not late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen columns a flight search returns, in their fixed order.
FLIGHT_COLUMNS = [
    "sigla_icao_empresa_aerea",
    "empresa_aerea",
    "numero_voo",
    "sigla_icao_aeroporto_origem",
    "desc_aeroporto_origem",
    "partida_prevista",
    "partida_real",
    "sigla_icao_aeroporto_destino",
    "desc_aeroporto_destino",
    "chegada_prevista",
    "chegada_real",
    "situacao_voo",
    "justificativa",
]

# The status word of a cancelled flight, compared after upper-casing only.
CANCELLED_STATUS = "CANCELADO"



def two_hours() -> Column:
    """The lateness threshold."""
    return F.expr("INTERVAL 2 HOURS")


def is_cancelled(prefix: str = "") -> Column:
    """Status equals the cancellation word after ``upper``; spaces are not trimmed."""
    return F.coalesce(F.upper(F.col(prefix + "situacao_voo")) == F.lit(CANCELLED_STATUS), F.lit(False))


def is_late_departure(prefix: str = "") -> Column:
    real, planned = F.col(prefix + "partida_real"), F.col(prefix + "partida_prevista")
    return F.coalesce(real > planned + two_hours(), F.lit(False))


def is_late_arrival(prefix: str = "") -> Column:
    real, planned = F.col(prefix + "chegada_real"), F.col(prefix + "chegada_prevista")
    return F.coalesce(real > planned + two_hours(), F.lit(False))


def is_disrupted(prefix: str = "") -> Column:
    return is_cancelled(prefix) | is_late_departure(prefix) | is_late_arrival(prefix)


def disruption_kind(prefix: str = "", none_value: str | None = None) -> Column:
    """The first test a flight meets: cancelled, late_departure, late_arrival."""
    return (
        F.when(is_cancelled(prefix), "cancelled")
        .when(is_late_departure(prefix), "late_departure")
        .when(is_late_arrival(prefix), "late_arrival")
        .otherwise(F.lit(none_value))
    )


def airline_code(prefix: str = "") -> Column:
    return F.upper(F.trim(F.col(prefix + "sigla_icao_empresa_aerea")))


def airport(col: str) -> Column:
    """Airport code compared across tables: upper-cased and trimmed."""
    return F.upper(F.trim(F.col(col)))


def wall_micros(col: str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock TIMESTAMP_NTZ value.

    Computed as a difference of two wall-clock values, so it does not depend
    on the session time zone or on daylight-saving changes.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def minutes_between(later: str, earlier: str) -> Column:
    """(later - earlier) in minutes as a double, NULL if either is NULL."""
    return (wall_micros(later) - wall_micros(earlier)).cast("double") / F.lit(60_000_000.0)
