"""A table maintained by a stream equals the one its batch job builds."""

import pytest
from compare import diff, normalise, spark_rows

from enrichkit.plans import flights, invoices, places
from enrichkit.session import run_folder
from enrichkit.sources import read_table
from enrichkit.streaming import jobs, silent


@pytest.mark.parametrize(("stream", "batch"), [
    (jobs.stream_flight_updates, flights.ingest_flights_br),
    (jobs.stream_cep_lookup, places.build_cep_lookup),
    (jobs.stream_weather_merge, places.build_daily_weather),
    (jobs.stream_request_enrichment, places.enrich_customer_requests),
    (jobs.stream_invoice_extraction, invoices.extract_invoices),
])
def test_stream_equals_batch_job(spark, data_root, stream, batch):
    base = f"{data_root}/sf0.001"
    columns, found = spark_rows(stream(spark, base))
    expected = normalise(spark_rows(batch(spark, base).select(*columns))[1])
    assert normalise(found) == expected, diff(expected, normalise(found))


def test_restart_with_late_and_redelivered_records_changes_nothing(spark, data_root):
    base, root = f"{data_root}/sf0.001", run_folder(spark, "arriving")
    ids = {"flights_br": "registro_id", "flights_mx": "registro_id", "customer_requests": "request_id"}
    # Half of the records, the other half with older versions among them, and some of the first again.
    for part in ("hash({0}) % 2 = 0", "hash({0}) % 2 <> 0", "hash({0}) % 10 = 0"):
        for name, key in ids.items():
            read_table(spark, base, name).where(part.format(key)).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        feeds = {"br": f"{root}/flights_br", "mx": f"{root}/flights_mx"}
        jobs.start_customer_notices(spark, feeds, f"{root}/customer_requests", f"{root}/notices", 1)
        jobs.start_flight_updates(spark, feeds["br"], f"{root}/updates", 1)
        jobs.start_disruption_alerts(spark, feeds["br"], f"{root}/alerts", 1)
        silent.start_silent_flights(spark, feeds, read_table(spark, base, "airports"), f"{root}/silent", 1)
    for found, whole in [
        (jobs.notice_table(spark, f"{root}/notices"), jobs.stream_customer_notices(spark, base)),
        (jobs.current_table(spark, f"{root}/updates"), flights.ingest_flights_br(spark, base)),
        (jobs.alert_table(spark, f"{root}/alerts"), jobs.stream_disruption_alerts(spark, base)),
        (silent.silent_flights(spark, f"{root}/silent"), silent.stream_silent_flights(spark, base)),
    ]:
        expected, actual = normalise(spark_rows(whole.select(*found.columns))[1]), normalise(spark_rows(found)[1])
        assert expected == actual, diff(expected, actual)


def test_silence_is_noticed_without_a_record_of_the_flight(spark):
    """The flights are made up for this test.  Their origin is three hours behind UTC, so deadlines are at 18:00 UTC."""
    root = run_folder(spark, "silence")
    airports = spark.createDataFrame([(1, "AAAA", "America/Sao_Paulo"), (2, "BBBB", "UTC")], "airport_id long, icao_code string, time_zone string")
    raised = []
    for i, records in enumerate([
        [(1, "10", "AAAA", None, "2024-01-10 08:00"), (2, "20", "AAAA", None, "2024-01-10 09:00")],
        [(3, "30", "AAAA", "2024-01-10 12:05", "2024-01-10 18:00")],  # another flight moves the clock to the deadline
        [(4, "10", "AAAA", "2024-01-10 12:10", "2024-01-10 15:20"), (5, "20", "AAAA", "2024-01-10 15:30", "2024-01-10 18:40")],
        [(6, "20", "BBBB", None, "2024-01-10 07:00")],  # an earlier record names another origin, in UTC
    ]):
        rows = [(n, "XX", flight, "2024-01-10 12:00", left, origin, at) for n, flight, origin, left, at in records]
        table = spark.createDataFrame(rows, "registro_id long, airline string, flight string, due string, left string, origin string, at string").selectExpr(
            "registro_id", "airline AS sigla_icao_empresa_aerea", "flight AS numero_voo", "CAST(due AS TIMESTAMP_NTZ) AS partida_prevista",
            "CAST(left AS TIMESTAMP_NTZ) AS partida_real", "origin AS sigla_icao_aeroporto_origem", "CAST(at || ':00Z' AS TIMESTAMP) AS registrado_em",
        )
        table.coalesce(1).write.mode("append").parquet(f"{root}/feed")
        silent.start_silent_flights(spark, {"br": f"{root}/feed"}, airports, f"{root}/out")
        found = silent.silent_flights(spark, f"{root}/out").selectExpr("numero_voo", "date_format(deadline, 'HH:mm')", "date_format(last_heard_at, 'HH:mm')", "date_format(reported_at, 'HH:mm')")
        raised.append(sorted(tuple(r) for r in found.collect()))
    assert raised == [
        [],
        [("10", "18:00", "08:00", None), ("20", "18:00", "09:00", None)],
        [("20", "18:00", "09:00", "18:40")],
        [("20", "15:00", "09:00", "18:40")],
    ]


def test_notices_are_read_as_they_were_written(spark, data_root):
    """There can be far more notices than requests and alerts, so no step may shuffle them."""
    found = jobs.stream_customer_notices(spark, f"{data_root}/sf0.001")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
