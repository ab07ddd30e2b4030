"""Rule-by-rule tests on small rows built here, including odd ones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from enrichkit.functions import dates, json as J
from enrichkit.operators import current as cur
from enrichkit.operators import geocode as geo
from enrichkit.operators import invoices as inv
from enrichkit.operators import weather as wx
from enrichkit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)
REG = dt.datetime(2024, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def flight(rid, *, status="REALIZADO", dep=T0, dep_real=None, arr_real=None, origin="SBGR", dest="MMMX",
           airline="ab1", number=" 100 ", reg=REG):
    arr = dep + dt.timedelta(hours=9) if dep else None
    return (rid, airline, "Airline", number, origin, "Origin", dep, dep_real, dest, "Dest", arr, arr_real, status, None, reg)


def flights_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["flights_br"])


# -- flight search -------------------------------------------------------------


# -- current flights ---------------------------------------------------------------

def test_current_flights_latest_version_and_counts(spark):
    later = REG + dt.timedelta(hours=1)
    rows = [
        flight(1, status="NÃO INFORMADO"),
        flight(2, status="CANCELADO", reg=later),
        flight(2, status="CANCELADO", reg=later),          # redelivered copy
        flight(3, status="REALIZADO", reg=later),          # same time, greater id wins
        flight(4, number="   "),                           # unusable: quarantined
        flight(5, dep=None),                               # unusable: quarantined
    ]
    df = flights_df(spark, rows)
    out = cur.current_flights(df).collect()
    assert len(out) == 1
    assert (out[0].registro_id, out[0].versions, out[0].airline_code, out[0].numero_voo) == (3, 3, "AB1", "100")
    q = {r.registro_id: r.reason for r in cur.quarantined_records(df).collect()}
    assert q == {4: "empty_flight_number", 5: "null_scheduled_departure"}
    # Any split of the feed merged in any order gives the same table.
    a, b = flights_df(spark, rows[:2]), flights_df(spark, rows[3:])
    merged = cur.merge_current(cur.current_flights(b), cur.keyed_versions(a).dropDuplicates(["registro_id"]))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, cur.current_flights(df.repartition(3)).collect()))


def test_history_intervals(spark):
    rows = [flight(1), flight(2, reg=REG), flight(3, reg=REG + dt.timedelta(hours=2))]
    h = sorted(cur.flight_history(flights_df(spark, rows)).collect(), key=lambda r: r.version_no)
    assert [r.registro_id for r in h] == [1, 2, 3]
    assert h[0].valid_to == h[0].valid_from  # equal registration times: zero-length interval
    assert [r.is_current for r in h] == [False, False, True]


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 10**9])
def test_history_is_the_same_for_any_bucket_width(spark, bucket_seconds):
    offsets = [0, 0, 5, 61, 61, 3600, 3601, 7300, 90000, 90000, 90001]
    rows = [flight(i + 1, reg=REG + dt.timedelta(seconds=o)) for i, o in enumerate(offsets)]
    rows += [flight(50, number="200", reg=REG), flight(51, number="200", reg=REG - dt.timedelta(days=3))]
    rows += [rows[3]]                                       # a redelivered copy
    got = sorted(tuple(r) for r in cur.flight_history(flights_df(spark, rows), bucket_seconds).select(
        "numero_voo", "version_no", "registro_id", "valid_from", "valid_to", "is_current").collect())
    expected = []
    for number in ("100", "200"):
        vs = sorted({(r[14], r[0]) for r in rows if r[3].strip() == number})
        for i, (reg, rid) in enumerate(vs):
            nxt = vs[i + 1][0] if i + 1 < len(vs) else None
            expected.append((number, i + 1, rid, reg, nxt, nxt is None))
    norm = [(a, b, c, d.astimezone(dt.timezone.utc), e and e.astimezone(dt.timezone.utc), f) for a, b, c, d, e, f in got]
    assert sorted(norm) == sorted(expected)


def test_status_changes_count_consecutive_differences(spark):
    t = [REG + dt.timedelta(hours=h) for h in range(5)]
    rows = [
        flight(1, status="PREVISTO", reg=t[0]), flight(2, status=" previsto ", reg=t[1]),   # same status
        flight(3, status=None, reg=t[2]), flight(4, status="CANCELADO", reg=t[3]),         # two changes
        flight(4, status="CANCELADO", reg=t[3]),                                            # redelivered copy
        flight(5, status="REALIZADO", number="200", reg=t[0]),                              # one version only
        flight(6, status="REALIZADO", airline="zz9", reg=t[0]), flight(7, status="ATRASADO", airline="zz9", reg=t[1]),
    ]
    got = {r.airline_code: tuple(r)[1:] for r in cur.status_changes(flights_df(spark, rows)).collect()}
    assert got == {"AB1": (2, 5, 1, 2), "ZZ9": (1, 2, 1, 1)}


# -- strict parsing --------------------------------------------------------------

@pytest.mark.parametrize("text,kind", [
    ('{"a":1}', "object"), (" [1, 2]\n", "array"), ('{"a":1} trailing', None), ("{'a':1}", None),
    ('{"a":1', None), ("NaN", None), ("", None), ("null", "null"), ('"x"', "string"), ("[{}],[{}]", None),
])
def test_strict_json(spark, text, kind):
    got = spark.createDataFrame([(text,)], "s string").select(J.json_type(J.strict_json(F.col("s")))).first()[0]
    assert got == kind


@pytest.mark.parametrize("text,ok", [
    ("2024-01-31", True), ("2024-01-31 23:59:59", True), ("2024-02-30", False), ("31/01/2024", False),
    ("2024-01-31 24:00:00", False), ("", False), ("2024-1-5", False), ("9999-12-31", True),
])
def test_strict_bound(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(dates.strict_bound("s")).first()[0]
    assert (got is not None) == ok


# -- geocoding ----------------------------------------------------------------------

def cep_responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cep_fetches"])


def test_cep_outcomes_and_choice(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(days=1)
    rows = [
        (1, "01310-900", t, 200, '{"lat":"-23.5","lng":-46.6}'),       # hit, number and string
        (2, "01310900", later, 404, '{"code":"not_found"}'),           # newer miss loses to the hit
        (3, "02000000", t, 200, "[]"),                                 # miss
        (4, "03000000", t, None, None),                                # error
        (5, "03000000", later, 200, "<html>"),                         # error, newer
        (6, "04000000", t, 200, '{"lat":"","lng":"1"}'),               # error: empty coordinate
        (7, "1310900", t, 200, '{"lat":"1","lng":"1"}'),               # invalid code: quarantined
        (7, "1310900", t, 200, '{"lat":"1","lng":"1"}'),               # repeated row
    ]
    lookup = {r.cep: r for r in geo.build_cep_lookup(cep_responses(spark, rows)).collect()}
    assert (lookup["01310900"].outcome, lookup["01310900"].latitude, lookup["01310900"].responses) == ("hit", -23.5, 2)
    assert lookup["02000000"].outcome == "miss"
    assert (lookup["03000000"].outcome, lookup["03000000"].fetch_id) == ("error", 5)
    assert lookup["04000000"].outcome == "error" and lookup["04000000"].latitude is None
    assert set(lookup) == {"01310900", "02000000", "03000000", "04000000"}
    q = geo.quarantined_codes(geo.classify_cep_responses(cep_responses(spark, rows)), "cep").collect()
    assert [r.fetch_id for r in q] == [7]


def test_geocode_keeps_every_row(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    lk = geo.build_cep_lookup(cep_responses(spark, [(1, "13401843", t, 200, '{"lat":"-22.7","lng":"-47.6"}'),
                                                    (2, "13401843", t, 200, '{"lat":"-22.7","lng":"-47.6"}'),
                                                    (3, "20000000", t, None, None)]))
    req = spark.createDataFrame([(1, "13401-843"), (2, "13401843"), (3, None), (4, "99999999"), (5, "20000000"), (6, "abc")],
                                "request_id bigint, cep string")
    out = {r.request_id: r for r in geo.geocode_cep(req, lk).collect()}
    assert len(out) == 6
    assert out[1].latitude == out[2].latitude == -22.7 and out[1].geo_status == "hit"
    assert (out[3].latitude, out[3].geo_status) == (geo.SAO_PAULO[0], "miss")
    assert (out[4].longitude, out[6].geo_status) == (geo.SAO_PAULO[1], "miss")
    assert (out[5].latitude, out[5].geo_status) == (None, "error")
    nulls = {r.request_id: r for r in geo.geocode_cep(req, lk, on_miss="null").collect()}
    assert nulls[4].latitude is None and nulls[4].geo_status == "miss"


def test_mx_places(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "99998", t, 200, '{"places":[{"latitude":"19.5","longitude":"-99.1"},{"latitude":"0","longitude":"0"}]}'),
            (2, "01000", t, 200, '{"places":[]}'), (3, "02000", t, 200, '{"places":null}'),
            (4, "03000", t, 200, '{"places":[{}]}'), (5, "04000", t, 200, "{}"), (6, "1000", t, 200, "{}")]
    lk = {r.postalcode: r for r in geo.build_mx_lookup(spark.createDataFrame(rows, SCHEMAS["mx_postal_fetches"])).collect()}
    assert (lk["99998"].outcome, lk["99998"].latitude) == ("hit", 19.5)
    assert [lk[c].outcome for c in ["01000", "02000", "03000", "04000"]] == ["miss", "error", "error", "miss"]
    assert "1000" not in lk


# -- weather --------------------------------------------------------------------------

def test_daily_weather_positions(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = json.dumps({"daily": {"temperature_2m_max": [None, 18.0], "precipitation_sum": [1.5, None, 0.2]}})
    rows = [(1, "forecast", -23.5502784, -46.6342179, "2024-01-01", "2024-01-03", t, 200, body),
            (2, "forecast", 1.0, 1.0, "2024-01-01", "2024-01-01", t, 200, '{"daily":{"temperature_2m_max":[30.0],"precipitation_sum":[-1.0]}}'),
            (3, "forecast", 1.0, 1.0, "2024-01-01", "2024-01-01", t - dt.timedelta(days=1), 200, '{"daily":{"temperature_2m_max":[10.0],"precipitation_sum":[5.0]}}'),
            (4, "forecast", 2.0, 2.0, "2024-01-01", "2024-01-01", t, 400, '{"error":true}')]
    daily = {(r.latitude, r.day.isoformat()): r for r in wx.build_daily_weather(spark.createDataFrame(rows, SCHEMAS["weather_fetches"])).collect()}
    assert set(daily) == {(-23.5502784, "2024-01-01"), (1.0, "2024-01-01")}
    first = daily[(-23.5502784, "2024-01-01")]
    assert (first.temperature_in_celsius, first.precipitation_mm, first.precipitation) == (None, 1.5, "yes")
    assert (daily[(1.0, "2024-01-01")].fetch_id, daily[(1.0, "2024-01-01")].precipitation) == (2, "no")


def test_forecast_fallback_is_whole_record(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = json.dumps({"daily": {"temperature_2m_max": [None], "precipitation_sum": [0.0]}})
    daily = wx.build_daily_weather(spark.createDataFrame([(1, "forecast", -19.4326, -99.1332, "2025-02-01", "2025-02-01", t, 200, body)],
                                                         SCHEMAS["weather_fetches"]))
    req = spark.createDataFrame([(1, -19.4326, -99.1332, "2025-02-01"), (2, 19.4326, -99.1332, "2025-02-01"), (3, None, -99.1332, "2025-02-01"),
                                 (4, -19.4326, -99.1332, "2025/02/01")], "request_id bigint, latitude double, longitude double, travel_day string")
    out = {r.request_id: r for r in wx.forecast_weather(req, daily).collect()}
    assert (out[1].temperature_in_celsius, out[1].precipitation_mm, out[1].weather_status) == (None, 0.0, "hit")
    for k in (2, 3, 4):
        assert (out[k].temperature_in_celsius, out[k].precipitation_mm, out[k].precipitation, out[k].weather_status) == (25.0, 4.3, "yes", "miss")


# -- invoices -----------------------------------------------------------------------------

# Made-up model answers for the test, one per row of the parsing table.
ANSWERS = {
    1: ('[{"nome":"Ana","cpf":"123.456.789-09","produtos":["TV","Rádio"]}]', 1),
    2: ('{"nome":"Bia","cpf":"12345678909","produtos":"TV, Cabo"}', 1),
    3: ('[{"nome":"C"},{"nome":"D","produtos":"x"}]', 2),
    4: ("[]", 0), 5: (None, 0), 6: ('Resposta: [{"nome":"E"}]', 0), 7: ('```json\n[{"nome":"F"}]\n```', 0),
    8: ('[{"nome":"G"}] e mais', 0), 9: ("[{'nome':'H'}]", 0), 10: ('[{"nome":"I"', 0), 11: ("[1, 2]", 0),
    12: ('[null, {"Nome":"J","cpf":12345678909}]', 2), 13: ('{"cpf": 012}', 0),
}


def test_range_summary_bounds(spark):
    d0 = dt.date(2024, 1, 10)
    daily = spark.createDataFrame(
        [("history", -23.5, -46.6, d0 + dt.timedelta(days=i), 20.0 + i, float(i % 2), "yes" if i % 2 else "no", 1)
         for i in range(3)],
        "service string, latitude double, longitude double, day date, temperature_in_celsius double, "
        "precipitation_mm double, precipitation string, fetch_id long",
    )
    requests = spark.createDataFrame([
        (1, -23.5, -46.6, "2024-01-09", "2024-01-11"),   # partly covered
        (2, -23.5, -46.6, "2024-01-10", "9999-12-31"),   # open-ended: bounded by the stored days
        (3, -23.5, -46.6, "2024-01-12", "2024-01-10"),   # inverted
        (4, None, -46.6, "2024-01-10", "2024-01-12"),    # no coordinates
    ], "request_id long, latitude double, longitude double, range_start string, range_end string")
    got = {r.request_id: (r.range_days, r.covered_days, r.rainy_days, r.max_temperature, r.status)
           for r in wx.range_summary(requests, daily).collect()}
    assert got[1] == (3, 2, 1, 21.0, "partial")
    assert got[2][1:] == (3, 1, 22.0, "partial") and got[2][0] > 2_900_000
    assert got[3] == (0, 0, 0, None, "invalid_range")
    assert got[4] == (3, 0, 0, None, "none")


def test_answer_parsing_table(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame([(k, t, f"f{k}", f"Documento {k}") for k in ANSWERS] + [(100, t, "empty", ""), (101, t, "nodoc", None), (102, t, "noreply", "x")],
                                 SCHEMAS["invoice_docs"])
    replies = spark.createDataFrame([(k, k, "m", t, a) for k, (a, _) in ANSWERS.items()] + [(1000 + 1, 1, "m", t - dt.timedelta(days=1), "[]"), (500, 100, "m", t, "{}")],
                                    SCHEMAS["model_replies"])
    rows = inv.extract_invoices(docs, replies).collect()
    counts = {k: 0 for k in ANSWERS}
    for r in rows:
        counts[r.doc_id] += 1
    assert counts == {k: n for k, (_, n) in ANSWERS.items()}
    by = {(r.doc_id, r.record_no): r for r in rows}
    assert by[(1, 0)].produtos == '["TV","Rádio"]'
    assert (by[(12, 0)].nome, by[(12, 1)].nome, by[(12, 1)].cpf) == (None, None, "12345678909")
    outcomes = {r.doc_id: r.outcome for r in inv.parse_outcome_report(inv.reply_outcomes(docs, replies)).collect()}
    assert (outcomes[4], outcomes[5], outcomes[6], outcomes[100], outcomes[101], outcomes[102]) == (
        "empty_array", "null_answer", "unparsed", "no_document", "no_document", "no_reply")
    products = {(r.doc_id, r.product_no): r.product for r in inv.product_names(inv.extract_invoices(docs, replies)).collect()}
    assert products[(1, 1)] == "Rádio" and products[(2, 1)] == "Cabo"
