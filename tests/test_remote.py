"""Fetching history weather and reading invoices in SQL, with services and models made up for the tests."""

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrichkit.operators import calls
from enrichkit.operators.remote import CEP_URL, HISTORY_URL
from enrichkit.plans import remote
from enrichkit.plans.remote import fetch_history
from enrichkit.plans.sql_functions import register_invoice_function
from enrichkit.sources.services import service_source
from enrichkit.sources.tables import SCHEMAS


def test_history_is_fetched_once_per_place_and_range_and_not_again(spark):
    columns = "request_id long, latitude double, longitude double, range_start string, range_end string"
    requests = spark.createDataFrame(
        [(1, -23.5, -46.6, "2024-01-01", "2024-01-02"), (2, -23.5, -46.6, "2024-01-01", "2024-01-02"), (3, 1.0, 2.0, "2024-01-05", "2024-01-05"),
         (4, None, 2.0, "2024-01-05", "2024-01-05"), (5, 1.0, 2.0, "2024-01-05", "2024-01-04"), (6, 1.0, 2.0, "05/01/2024", "2024-01-06")],
        columns,
    )

    def service(url):
        if "latitude=1.0" in url:
            raise TimeoutError
        return 200, json.dumps({"daily": {"temperature_2m_max": [30.0, 31.0], "precipitation_sum": [0.0, 2.5]}})

    stored = spark.createDataFrame([(7, "forecast", 1.0, 2.0, "2024-01-05", "2024-01-05", None, 200, "{}")], SCHEMAS["weather_fetches"])
    new = fetch_history(requests, stored, service)
    rows = {(r["latitude"], r["start_date"], r["end_date"], r["status"]) for r in new.collect()}
    assert new.count() == 2 and rows == {(-23.5, "2024-01-01", "2024-01-02", 200), (1.0, "2024-01-05", "2024-01-05", None)}
    assert new.columns == stored.columns and new.where("fetch_id <= 7 OR service <> 'history'").isEmpty()
    again = fetch_history(requests, stored.unionByName(new), service)
    assert [r["latitude"] for r in again.collect()] == [1.0]


def test_invoice_function_reads_strict_answers_only(spark):
    answers = {
        "two": ' [{"nome": "Zoë", "cpf": 12, "produtos": ["p", "ç"]}, null]\n', "one": '{"nome": "A", "Cpf": "1"}', "prose": 'Here: {"nome": "A"}',
        "more": '{"nome": "A"} and more', "mixed": '[{"nome": "A"}, 1]', "none": None, "empty list": "[]",
    }

    def model(prompts):
        return [next(a for name, a in answers.items() if f"\n{name}\n" in p) for p in prompts]

    register_invoice_function(spark, model)
    spark.createDataFrame([(d,) for d in [*answers, "", None]], "document string").createOrReplaceTempView("asked")
    rows = spark.sql("SELECT document, f.* FROM asked, LATERAL extract_features_nfe(document => asked.document) f").collect()
    assert {tuple(r) for r in rows} == {("two", "Zoë", "12", '["p","ç"]'), ("two", None, None, None), ("one", "A", None, None)}
    assert len(rows) == 3


def test_second_runs_ask_only_for_what_is_missing(spark, data_root):
    base, store = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = lambda url: (200, '{"lat": "1", "lng": "2"}') if "cep" in url and sum(map(ord, url)) % 2 else (None, None)
    answered = lambda rows: rows.where("status = 200").select("service", "key")
    first = remote.fetch_backlog_responses(spark, base, half, store)
    first = spark.createDataFrame(first.collect(), first.schema)
    second = remote.fetch_backlog_responses(spark, base, lambda url: (None, None), store)
    again = Counter(map(tuple, second.select("service", "key").collect())) - Counter(map(tuple, first.select("service", "key").collect()))
    usable = {tuple(r) for r in answered(first).collect()}
    assert usable and again.keys() == {tuple(r) for r in first.select("service", "key").collect()} - usable
    for table in ("cep_fetches", "mx_postal_fetches", "weather_fetches"):
        ids = spark.read.parquet(f"{store}/{table}").select("fetch_id")
        assert ids.distinct().count() == ids.count() and not ids.join(spark.read.parquet(f"{base}/{table}.parquet"), "fetch_id").count()
    history = [remote.fetch_history_weather(spark, base, lambda url: (200, '{"daily": {"temperature_2m_max": [1.0], "precipitation_sum": [0.0]}}'), store).count() for _ in range(2)]
    assert history[0] > 0 == history[1]


def test_a_text_is_sent_to_the_model_once_over_all_runs(spark, data_root):
    base, store = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {tuple(r) for r in remote.infer_invoice_answers(spark, base, lambda prompts: ["[]"] * len(prompts), store=store).collect()}

    def stopped(prompts):
        raise AssertionError("asked again")

    assert {tuple(r) for r in remote.infer_invoice_answers(spark, base, stopped, store=store).collect()} == first
    replies = spark.read.schema(SCHEMAS["model_replies"]).parquet(store + "/model_replies")
    docs = spark.read.parquet(f"{base}/invoice_docs.parquet").where("document <> ''")
    assert replies.count() == docs.select("document").distinct().count() and len(first) == spark.read.parquet(f"{base}/invoice_docs.parquet").count()


def test_calls_keep_to_the_budget_and_go_on_after_a_stop(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/calls"
    codes = spark.createDataFrame([("a", str(i)) for i in range(21)] + [("b", "x")], "service string, code string")
    # Code n answers after n % 6 failures; a call for 7 breaks the first run.
    broken = F.when(F.col("code") == "7", F.raise_error(F.lit("stopped"))).otherwise(F.lit(200))
    status = F.when(F.col("attempt") <= F.coalesce(F.expr("try_cast(code AS int)") % 6, F.lit(0)), 503)
    with pytest.raises(Exception, match="stopped"):
        calls.call_once(codes, lambda c: c.repartition(8, "code").select("*", broken.alias("status"), F.lit("early").alias("body")), store, {"a": 21, "b": 1})
    early = {r["code"] for r in calls.read_appended(spark, store, calls.CALLS).collect()}
    client = lambda c: c.select("*", status.otherwise(200).alias("status"), F.lit("late").alias("body"))
    runs, seen = [], len(early)
    while calls.call_once(codes, client, store, {"a": 11, "b": 1}, wait_seconds=0) is not None:
        made = calls.read_appended(spark, store, calls.CALLS).count()
        runs.append(made - seen)
        seen = made
    assert max(runs) <= 12
    for r in calls.progress(spark, store).collect():
        failures = int(r["code"]) % 6 if r["code"] != "x" else 0
        assert (r["calls"], r["status"], r["body"]) == ((1, 200, "early") if r["code"] in early else (min(4, failures + 1), 200 if failures < 4 else 503, "late"))
    assert calls.read_appended(spark, store, calls.CALLS).groupBy("service", "code", "attempt").count().where("count > 1").isEmpty()


def test_services_are_read_like_a_table(spark):
    def transport(url):
        if url.endswith("0"):
            raise TimeoutError
        return 200, url

    spark.dataSource.register(service_source(transport, {"cep_fetches": CEP_URL, "weather_fetches": HISTORY_URL}))
    read = lambda table, keys: spark.read.format("service_responses").option("table", table).option("keys", keys).option("tasks", 2).load()
    codes = read("cep_fetches", "01310901;20040020;01310901;30")
    assert codes.schema == SCHEMAS["cep_fetches"] and codes.rdd.getNumPartitions() == 2
    assert [(r["cep"], r["status"]) for r in codes.orderBy("fetch_id").collect()] == [("01310901", 200), ("20040020", None), ("30", None)]
    [day] = read("weather_fetches", "-23.5,-46.6,2024-01-01,2024-01-02").collect()
    assert (day["service"], day["latitude"], day["end_date"]) == ("history", -23.5, "2024-01-02") and "start_date=2024-01-01" in day["body"]
