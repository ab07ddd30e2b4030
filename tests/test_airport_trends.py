"""Moving delay percentiles and airports disrupted together, against plain counts over small tables."""

import datetime as dt
import random
import statistics
from math import ceil

from enrichkit.operators import flight_stats

START = dt.datetime(2024, 1, 1)


def test_ranks_of_moving_percentiles_stay_within_one_percent(spark):
    draw = random.Random(5)
    flights = []
    for _ in range(30_000):
        due = START + dt.timedelta(days=draw.choice([0, 1, 2, 3, 29, 30, 31, 75]), minutes=draw.randrange(1440))
        flights.append((draw.choice(["aa ", "AA", "AA", "BB"]), due, due + dt.timedelta(seconds=draw.choice([0, 60, int(draw.expovariate(1 / 3000))]))))
    flights += [("CC", START, START + dt.timedelta(minutes=7)), ("CC", START, None), ("DD", START, None)]
    current = spark.createDataFrame(flights, "sigla_icao_aeroporto_origem string, partida_prevista timestamp_ntz, partida_real timestamp_ntz")
    # Small sketches, so that they have to leave delays out.
    for size in (400, 4096):
        found = flight_stats.moving_delay_percentiles(flight_stats.delay_summaries(current, size)).collect()
        assert len(found) == 17
        for row in found:
            first = row["day"] - dt.timedelta(days=29)
            delays = sorted((left - due).total_seconds() / 60 for code, due, left in flights if left and code.strip().upper() == row["origin"] and first <= due.date() <= row["day"])
            assert row["flights"] == len(delays)
            for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
                wanted, slack = ceil(p * len(delays) / 100), ceil(len(delays) / 100)
                ranks = [i for i, delay in enumerate(delays, 1) if delay == row[name]]
                assert ranks and ranks[0] - slack <= wanted <= ranks[-1] + slack, (row, name)
