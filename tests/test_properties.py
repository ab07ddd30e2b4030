"""Properties of the jobs: plan shape, equivalences, row preservation and brute-force checks.

Where a job has no reference SQL, its result is compared here with a
direct computation in plain Python over small rows built by the test, or
with an exact computation over the smallest stored tables.
"""

import datetime as dt
import math
import os
import re
import random
import unicodedata
import zlib
from collections import Counter, deque

from pyspark.sql import functions as F

from enrichkit.functions.flights import airport, minutes_between
from enrichkit.operators import current as cur
from enrichkit.operators import flight_stats
from enrichkit.operators import remote
from enrichkit.operators import routes
from enrichkit.plans import flight_reports, flights, invoices, places
from enrichkit.operators.weather import FALLBACK
from enrichkit.plans.sql_functions import register
from enrichkit.session import stored
from enrichkit.sources.tables import SCHEMAS

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# -- plan shape ------------------------------------------------------------------

def test_flight_search_is_one_scan_without_shuffle(spark, data_root):
    plan = _plan(flights.disrupted_flights(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan
    assert "PushedFilters" in plan and "IsNotNull(partida_prevista)" in plan


def test_reports_read_only_the_columns_they_use(spark, data_root):
    base = f"{data_root}/sf0.001"
    for job in (flight_reports.disruption_by_route, flight_reports.connection_counts, flight_reports.daily_disruption_series):
        plan = _plan(job(spark, base))
        schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
        fields = [set(re.findall(r"[<,](\w+):", rs)) for rs in schemas]
        unused = {"empresa_aerea", "desc_aeroporto_origem", "desc_aeroporto_destino", "justificativa"}
        assert fields and all(not (f & unused) for f in fields), job.__name__


def test_only_remote_steps_run_python(spark, data_root):
    base = f"{data_root}/sf0.001"
    jobs = [
        flights.disrupted_flights, flights.disrupted_flights_batch, flights.ingest_flights_br,
        flights.answer_flight_searches, flight_reports.disruption_by_route, flight_reports.connection_counts,
        flight_reports.daily_disruption_series, places.geocode_cep, places.enrich_customer_requests,
        places.build_daily_weather, invoices.extract_invoices,
    ]
    for job in jobs:
        plan = _plan(job(spark, base))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


# -- equivalences ------------------------------------------------------------------

def test_sql_functions_equal_operators(spark, data_root):
    base = f"{data_root}/sf0.001"
    register(spark, base, prefix="props")
    got = spark.sql("SELECT * FROM get_delayed_or_cancelled_flights('2024-01-01', '2024-01-31', 'SBGR', 'MMMX')")
    assert _rows(got) == _rows(flights.disrupted_flights(spark, base))
    spark.read.parquet(f"{base}/customer_requests.parquet").createOrReplaceTempView("props_requests")
    by_sql = spark.sql(
        "SELECT request_id, get_coordinates_from_cep(cep).latitude AS lat, "
        "get_coordinates_from_cep(cep).longitude AS lon FROM props_requests"
    )
    by_df = places.geocode_cep(spark, base).select("request_id", "latitude", "longitude")
    assert _rows(by_sql) == _rows(by_df)
    for call, job in (("get_weather(latitude, longitude, travel_day)", places.forecast_weather),
                      ("get_historical_weather(latitude, longitude, range_start, range_end)", places.historical_weather)):
        by_sql = spark.sql(f"SELECT request_id, w.* FROM (SELECT request_id, {call} AS w FROM props_requests)")
        assert _rows(by_sql) == _rows(job(spark, base).select(*by_sql.columns)), call
    assert tuple(spark.sql("SELECT get_weather(0, 0, '2024-01-10')").first()[0]) == FALLBACK
    by_sql = spark.sql("SELECT request_id, get_coordinates_from_postalcode(postalcode => postalcode).latitude AS lat FROM props_requests")
    assert _rows(by_sql) == _rows(places.geocode_postal_mx(spark, base).select("request_id", "latitude"))
    got = spark.sql("SELECT * FROM get_delayed_or_cancelled_flights_mx('2024-02-01', '2024-02-29 23:59:59', 'mmun', '%')")
    assert _rows(got) == _rows(flights.disrupted_flights_mx(spark, base))


def test_enrichment_keeps_every_row(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        n = spark.read.parquet(f"{base}/customer_requests.parquet").count()
        for job in (places.geocode_cep, places.geocode_cep_or_null, places.geocode_postal_mx,
                    places.forecast_weather, places.enrich_customer_requests, places.weather_by_postal_code):
            out = job(spark, base)
            assert out.count() == n, job.__name__
            assert out.select("request_id").distinct().count() == n, job.__name__


def test_repartitioning_changes_no_result(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/odd/flights_br.parquet")
    a = flight_stats.disruption_by_route(cur.current_flights(feed))
    b = flight_stats.disruption_by_route(cur.current_flights(feed.repartition(7, "registro_id")))
    assert _rows(a) == _rows(b)


# -- remote steps with made-up stand-ins --------------------------------------------

def test_fetch_sends_each_distinct_key_once(spark):
    keys = spark.createDataFrame([("01001000",), ("01001000",), ("99999999",), (None,), ("a b/c",)], "cep string")

    def transport(url):
        # Made up for the test: echoes the URL, fails for one code.
        if "99999999" in url:
            raise TimeoutError("made-up timeout")
        return 200, url

    out = remote.fetch_responses(keys, remote.code_url(remote.CEP_URL, F.col("cep")), transport, partitions=3)
    got = {r.cep: (r.status, r.body) for r in out.collect()}
    assert out.count() == 3 and set(got) == {"01001000", "99999999", "a b/c"}
    assert got["99999999"] == (None, None)
    assert got["01001000"][0] == 200 and got["01001000"][1].endswith("/json/01001000")
    assert "a+b%2Fc" in got["a b/c"][1]


def test_inference_sends_each_distinct_text_once(spark, tmp_path):
    log = tmp_path / "calls.txt"
    docs = spark.createDataFrame(
        [(1, "nota A"), (2, "nota A"), (3, "nota B"), (4, None), (5, "")], "doc_id long, document string"
    )

    def model(prompts):
        # Made-up model for the test: records each prompt and answers with its checksum.
        with open(log, "a", encoding="utf-8") as f:
            for p in prompts:
                f.write(p.replace("\n", " ") + "\n")
        return [f'[{{"nome": "n{zlib.crc32(p.encode())}", "cpf": null, "produtos": []}}]' for p in prompts]

    out = {r.doc_id: r.answer for r in remote.infer_answers(docs, model, partitions=2).collect()}
    assert len(log.read_text(encoding="utf-8").splitlines()) == 2
    assert out[1] == out[2] != out[3]
    assert out[4] is None and out[5] is None


# -- round trip ----------------------------------------------------------------------

def test_export_round_trip(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    target = str(tmp_path / "export")
    written = flights.export_disrupted_flights(spark, base, target)
    back = spark.read.parquet(target)
    assert sorted(back.columns) == sorted(written.columns)
    expected = flight_stats.disrupted_for_export(flights.current_flights_both(spark, base))
    expected = expected.select(*[F.col(c).cast("date") if c == "day" else F.col(c) for c in written.columns])
    assert _rows(written) == _rows(expected) and expected.count() > 0
    markets = {p.split("=")[1] for p in os.listdir(target) if p.startswith("market=")}
    assert markets <= {"br", "mx"} and markets


# -- approximations against exact answers ---------------------------------------------

def test_approx_delay_quantiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {r.origin: r for r in flight_reports.approx_delay_quantiles(spark, base).collect()}
    delays = (
        flights.current_flights(spark, base, "br")
        .where(F.col("partida_real").isNotNull())
        .groupBy(airport("sigla_icao_aeroporto_origem").alias("origin"))
        .agg(F.sort_array(F.collect_list(minutes_between("partida_real", "partida_prevista"))).alias("d"))
    )
    for r in delays.collect():
        a, d = approx[r.origin], r.d
        n = len(d)
        assert a.flights == n
        slack = math.ceil(0.01 * n)
        for p, v in ((50, a.p50), (90, a.p90), (99, a.p99)):
            target = max(1, math.ceil(p / 100 * n))
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.origin, p)


def test_approx_distinct_ceps_within_two_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = places.approx_distinct_ceps(spark, base).first().distinct_ceps
    exact = places.geocode_cep(spark, base).where(F.col("cep_norm").isNotNull()).select("cep_norm").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_buyers_within_two_percent_per_month(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = {r.month: r.buyers for r in invoices.approx_distinct_buyers(spark, base).collect()}
    rows = invoices.extract_invoices(spark, base).join(spark.read.parquet(f"{base}/invoice_docs.parquet"), "doc_id")
    exact = {}
    for r in rows.select("cpf", "received_at").collect():
        digits = "".join(ch for ch in (r.cpf or "") if ch.isdigit())
        if len(digits) == 11:
            month = r.received_at.astimezone(dt.timezone.utc).date().replace(day=1)
            exact.setdefault(month, set()).add(digits)
    assert set(est) == set(exact) and exact
    for month, cpfs in exact.items():
        assert abs(est[month] - len(cpfs)) <= 0.02 * len(cpfs), month


def test_approx_distinct_buyers_keeps_one_sketch_per_month(spark, data_root):
    plan = invoices.approx_distinct_buyers(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct(" in line]
    assert sketches and not any("doc_id" in line for line in sketches)


def test_frequent_products_match_exact_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    names = Counter(
        unicodedata.normalize("NFC", r.product).lower() for r in invoices.invoice_products(spark, base).collect()
    )
    m = sum(names.values())
    got = {r.name: r.mentions for r in invoices.approx_top_products(spark, base).collect()}
    for name, n in names.items():
        if n >= 0.02 * m:
            assert name in got
        if n < 0.01 * m:
            assert name not in got
    for name, n in got.items():
        assert abs(n - names[name]) <= 0.005 * m


# -- route network against brute force ----------------------------------------------

def test_reachability_matches_breadth_first_search(spark):
    edges = [("SBGR", "SBRJ"), ("SBRJ", "SBSV"), ("SBSV", "SBGR"), ("SBGR", "SBGR"), ("SBSV", "SBRF"),
             ("SBRF", "SBFZ"), ("SBGR", "SBFZ"), ("SBBE", "SBGR"), ("SBMQ", "SBBE"), ("SBRF", "SBRF")]
    df = spark.createDataFrame(edges + edges[:3], "src string, dst string")
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    best, todo = {"SBGR": 0}, deque(["SBGR"])
    while todo:
        a = todo.popleft()
        for b in adj.get(a, ()):
            if b not in best:
                best[b] = best[a] + 1
                todo.append(b)
    got = {r.airport: r.legs for r in routes.reachability(df, "SBGR").collect()}
    assert got == best


def _flight(rid, origin, dest, dep, arr, status="REALIZADO"):
    reg = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)
    return (rid, "AB1", "Airline", str(rid), origin, "o", dep, None, dest, "d", arr, None, status, None, reg)


def test_connection_counts_match_all_pairs(spark):
    t = dt.datetime(2024, 1, 10, 8, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        _flight(1, "SBGR", "SBRJ", t, t + 60 * m),
        _flight(2, " sbgr ", "sbrj", t + 30 * m, t + 90 * m),              # codes need trimming
        _flight(3, "SBCF", "SBRJ", t, t + 60 * m),                         # same arrival as flight 1
        _flight(4, "SBRJ", "SBSV", t + 105 * m, t + 200 * m),              # exactly 45 minutes after 1 and 3
        _flight(5, "SBRJ", "SBPA", t + 300 * m, t + 400 * m),              # exactly 4 hours after 1 and 3
        _flight(6, "SBRJ", "SBPA", t + 300 * m + dt.timedelta(seconds=1), t + 400 * m),
        _flight(7, "SBRJ", "SBGR", t + 120 * m, t + 180 * m),              # back to the first origin
        _flight(8, "SBRJ", "SBSV", t + 150 * m, t + 240 * m, "cancelado"),  # cancelled
        _flight(9, "SBRJ", "SBSV", t + 105 * m - dt.timedelta(seconds=1), t + 200 * m),
        _flight(10, "SBRJ", None, t + 130 * m, t + 200 * m),                # no destination
        _flight(11, "SBRJ", "SBCT", t + 140 * m, None),                     # no scheduled arrival
        _flight(12, "SBCT", "SBCF", t + 15 * 60 * m, t + 15 * 60 * m + 50 * m),
        _flight(13, "SBCF", "SBGR", t + 16 * 60 * m + 40 * m, t + 18 * 60 * m),  # after midnight, 50 minutes after 12
        _flight(14, "SBCF", "SBPA", t + 23 * 60 * m, t + 23 * 60 * m + 30 * m),
        _flight(15, "SBPA", "SBBE", t + 24 * 60 * m + 45 * m, t + 27 * 60 * m),  # 75 minutes after 14
    ]
    current = cur.current_flights(spark.createDataFrame(rows, SCHEMAS["flights_br"]))
    usable = [
        (o.strip().upper(), d.strip().upper(), dep, arr)
        for (_, _, _, _, o, _, dep, _, d, _, arr, _, status, _, _) in rows
        if d is not None and dep is not None and arr is not None and status.upper() != "CANCELADO"
    ]
    expected = Counter()
    for i, (o1, d1, _, a1) in enumerate(usable):
        for j, (o2, d2, p2, _) in enumerate(usable):
            if i != j and d1 == o2 and o1 != d2 and a1 + 45 * m <= p2 <= a1 + 240 * m:
                expected[(o1, d1, d2)] += 1
    got = {(r.origin, r.via, r.destination): r.connections for r in routes.connection_counts(current).collect()}
    assert got == dict(expected)
    assert got[("SBGR", "SBRJ", "SBPA")] == 3 and ("SBGR", "SBRJ", "SBGR") not in got


def test_missed_connections_match_all_pairs_without_listing_them(spark):
    """The flights are made up for this test: any second of two days, some early and many late."""
    pick, start = random.Random(5), dt.datetime(2024, 1, 10)
    places = ["SBGR", "SBRJ", "SBSV", "SBPA"]
    rows = []
    for i in range(400):
        origin, dest = pick.sample(places, 2)
        dep = start + dt.timedelta(seconds=pick.randrange(0, 172_800, 300 if i % 2 else 1))
        arr = dep + dt.timedelta(minutes=pick.randint(40, 200))
        left, came = (t + dt.timedelta(minutes=pick.choice([-20, 0, 0, 15, 45, 180])) for t in (dep, arr))
        row = list(_flight(i, origin, dest, dep, arr))
        row[7], row[11] = (None if i % 17 == 0 else left), (None if i % 19 == 0 else came)
        rows.append(tuple(row))
    current = cur.current_flights(spark.createDataFrame(rows, SCHEMAS["flights_br"]))
    m, pairs, missed = dt.timedelta(minutes=1), Counter(), Counter()
    for a in rows:
        for b in rows:
            if a[8] == b[4] and a[4] != b[8] and a[10] + 45 * m <= b[6] <= a[10] + 240 * m and a[11] and b[7]:
                pairs[a[4], a[8], b[8]] += 1
                missed[a[4], a[8], b[8]] += b[7] < a[11] + 45 * m
    found = routes.missed_connections(current)
    assert {(r.origin, r.via, r.destination): (r.connections, r.missed) for r in found.collect()} == {k: (n, missed[k]) for k, n in pairs.items()}
    assert sum(missed.values()) > 100
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_merging_flights_moves_each_record_once(spark):
    at = dt.datetime(2024, 1, 10, 8, 0)
    feed = spark.createDataFrame([_flight(i, "SBGR", "SBRJ", at, at) for i in range(3)], SCHEMAS["flights_br"])
    current = cur.current_flights(feed.where("registro_id < 2"), unique_ids=True)
    merged = cur.merge_current(stored(current, "current"), feed.where("registro_id = 2"))
    assert merged.count() == 3
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
