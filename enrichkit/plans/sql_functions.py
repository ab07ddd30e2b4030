"""The jobs as SQL functions, under the names the per-call tools used.

:func:`register` creates temporary views over the stored tables and
temporary SQL functions over them:

* ``get_delayed_or_cancelled_flights(start_date, end_date, sigla_icao_aero_origem, sigla_icao_aero_destino)`` and
  ``get_delayed_or_cancelled_flights_mx(...)``: table functions returning
  the thirteen flight columns (the disrupted-flight search);
* ``search_current_flights(...)`` and ``search_current_flights_mx(...)``: the
  same search over the current flights;
* ``get_coordinates_from_cep(cep)`` and ``get_coordinates_from_postalcode(postalcode)``:
  scalar functions returning ``STRUCT<latitude, longitude>`` from the lookups;
* ``get_weather(latitude, longitude, day)`` and
  ``get_historical_weather(latitude, longitude, start, end)``: scalar
  functions returning the weather struct, with the fallback record on a miss.

:func:`register_invoice_function` adds ``extract_features_nfe(document)``, a
table function that reads buyer name, CPF and products from a document with a
language model of the caller.

The scalar functions hold a correlated subquery, which Spark rewrites into a
left join against the lookup view, so calling them over a table is a join,
not a lookup per row.

Temporary functions end with the session.  :func:`publish` creates the same
functions permanently in a database, over tables that :func:`save_tables` keeps there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.flights import FLIGHT_COLUMNS, is_disrupted
from enrichkit.operators.geocode import MEXICO_CITY, SAO_PAULO
from enrichkit.operators.invoices import text_key
from enrichkit.operators.remote import Model, answer_function
from enrichkit.operators.weather import FALLBACK
from enrichkit.plans.flights import current_flights
from enrichkit.plans.places import cep_lookup, daily_weather, mx_lookup
from enrichkit.session import stored
from enrichkit.sources import read_table

# A backslash before an ordinary character stands for that character, as in the DataFrame search.
VALID_PATTERN = r"regexp_replace(%s, r'(\\[\\%%_])|\\(.)|(\\)$', '$1$2$3$3')"

SEARCH_COMMENT = (
    "Flights cancelled or more than two hours late, scheduled between start and end "
    "(inclusive), from origin to destination (case-insensitive LIKE patterns)."
)


def _flight_search_sql(name: str, view: str, comment: str, types: dict[str, str]) -> str:
    cols = ",\n  ".join(f"{c} {types[c]}" for c in FLIGHT_COLUMNS)
    ts = types["partida_prevista"]
    return f"""
CREATE OR REPLACE {name}(start_date STRING, end_date STRING, sigla_icao_aero_origem STRING, sigla_icao_aero_destino STRING)
RETURNS TABLE (
  {cols}
)
COMMENT '{comment}'
RETURN SELECT {", ".join(FLIGHT_COLUMNS)}
FROM {view}
WHERE disrupted
  AND partida_prevista BETWEEN CAST(start_date AS {ts}) AND CAST(end_date AS {ts})
  AND sigla_icao_aeroporto_origem ILIKE {VALID_PATTERN % "sigla_icao_aero_origem"}
  AND sigla_icao_aeroporto_destino ILIKE {VALID_PATTERN % "sigla_icao_aero_destino"}
"""


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The tables behind the functions."""
    flights = {f"flights_{m}": read_table(spark, base_dir, f"flights_{m}") for m in ("br", "mx")}
    flights |= {f"current_flights_{m}": current_flights(spark, base_dir, m) for m in ("br", "mx")}
    tables = {name: rows.withColumn("disrupted", is_disrupted()) for name, rows in flights.items()}
    lookups = {"cep_lookup": cep_lookup, "mx_lookup": mx_lookup, "daily_weather": daily_weather}
    return tables | {name: build(spark, base_dir) for name, build in lookups.items()}


def register(spark: SparkSession, base_dir: str, prefix: str = "enrichkit") -> None:
    """Create the temporary views and SQL functions over the tables in ``base_dir``."""
    for name, rows in _tables(spark, base_dir).items():
        rows.createOrReplaceTempView(f"{prefix}_{name}")
    _create_functions(spark, "TEMPORARY FUNCTION ", f"{prefix}_")


def save_tables(spark: SparkSession, base_dir: str, database: str) -> None:
    """Save the functions' tables in ``database``, with the latest stored model reply to each invoice text.

    Each run writes tables of its own and then points the views that the functions read to them.  So published
    functions see the new rows at once, and a query that is still reading the former tables isn't disturbed.
    """
    docs, replies = read_table(spark, base_dir, "invoice_docs"), read_table(spark, base_dir, "model_replies")
    latest = F.max(F.struct("answered_at", "reply_id", "answer"))["answer"].alias("answer")
    answers = replies.join(docs.select("doc_id", text_key().alias("text_sha256")), "doc_id").groupBy("text_sha256").agg(latest)
    run = uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, rows in (_tables(spark, base_dir) | {"invoice_answers": answers}).items():
        rows.write.saveAsTable(f"{database}.{name}_{run}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {database}.{name}_{run}")


def publish(spark: SparkSession, database: str, model: str | None = None) -> None:
    """Create the functions permanently in ``database``, over the tables that :func:`save_tables` keeps there.

    They last as long as the catalog does: with a metastore, every later session can call them.  Spark finds table
    functions in the current database only, so sessions choose ``database`` as theirs first.  ``model`` names a
    permanent SQL function from a document's text to the model's answer; without it the stored replies answer.
    """
    _create_functions(spark, f"FUNCTION {database}.", f"{database}.")
    if model is None:
        model = f"{database}.stored_invoice_answer"
        spark.sql(f"""
CREATE OR REPLACE FUNCTION {model}(document STRING) RETURNS STRING
COMMENT 'The latest stored reply of the language model to the text of an invoice.'
RETURN (SELECT max(a.answer) FROM {database}.invoice_answers a WHERE a.text_sha256 = sha2(stored_invoice_answer.document, 256))
""")
    _create_invoice_function(spark, f"FUNCTION {database}.", model)


def publish_functions(spark: SparkSession, base_dir: str, database: str = "enrichkit") -> DataFrame:
    """Publish the functions in ``database`` and answer every customer request with them, from a session of its own.

    That session also calls the three table functions, so functions that later sessions can't use fail here.
    """
    save_tables(spark, base_dir, database)
    publish(spark, database)
    later = spark.newSession()
    later.catalog.setCurrentDatabase(database)
    for search in ("get_delayed_or_cancelled_flights", "get_delayed_or_cancelled_flights_mx"):
        later.sql(f"SELECT count(*) FROM {search}('0001-01-01', '9999-12-31', '%', '%')").collect()
    read_table(later, base_dir, "invoice_docs").createOrReplaceTempView("invoices_to_read")
    later.sql(f"SELECT count(f.nome) FROM invoices_to_read d, LATERAL extract_features_nfe(d.document) f").collect()

    answers = stored(read_table(later, base_dir, "customer_requests").selectExpr(
        "request_id",
        "get_coordinates_from_cep(cep) AS cep",
        "get_coordinates_from_postalcode(postalcode) AS mx",
        "get_weather(latitude, longitude, travel_day) AS forecast",
        "get_historical_weather(latitude, longitude, range_start, range_end) AS history",
    ), "published-answers")
    members = {"cep": ["latitude", "longitude"], "mx": ["latitude", "longitude"]}
    members |= dict.fromkeys(["forecast", "history"], ["temperature_in_celsius", "precipitation_mm", "precipitation"])
    columns = [F.col(f"{of}.{name}").alias(f"{of}_{name}") for of, names in members.items() for name in names]
    return spark.read.parquet(*answers.inputFiles()).select("request_id", *columns)


def _create_functions(spark: SparkSession, create: str, tables: str) -> None:
    """Create all functions but the invoice one; ``create`` stands before their names, ``tables`` before the tables'."""
    types = {f.name: f.dataType.simpleString() for f in spark.table(f"{tables}flights_br").schema.fields}
    for name, flights in [
        ("get_delayed_or_cancelled_flights", "flights_br"), ("get_delayed_or_cancelled_flights_mx", "flights_mx"),
        ("search_current_flights", "current_flights_br"), ("search_current_flights_mx", "current_flights_mx"),
    ]:
        spark.sql(_flight_search_sql(create + name, tables + flights, SEARCH_COMMENT, types))
    # A bare argument would mean the table's column of that name, so arguments carry their function's name.
    for name, view, key, norm, point in [
        ("get_coordinates_from_cep", "cep_lookup", "cep",
         "CASE WHEN length(regexp_replace({arg}, '[^0-9]', '')) = 8 THEN regexp_replace({arg}, '[^0-9]', '') END", SAO_PAULO),
        ("get_coordinates_from_postalcode", "mx_lookup", "postalcode",
         "CASE WHEN trim({arg}) RLIKE '^[0-9]{{5}}$' THEN trim({arg}) END", MEXICO_CITY),
    ]:
        spark.sql(f"""
CREATE OR REPLACE {create}{name}({key} STRING)
RETURNS STRUCT<latitude: DOUBLE, longitude: DOUBLE>
COMMENT 'Coordinates of a postal code from the stored lookup; a default point when the code is unknown, NULLs on an error.'
RETURN coalesce(
  (SELECT max(CASE WHEN l.outcome = 'hit' THEN named_struct('latitude', l.latitude, 'longitude', l.longitude)
                   WHEN l.outcome = 'error' THEN named_struct('latitude', CAST(NULL AS DOUBLE), 'longitude', CAST(NULL AS DOUBLE)) END)
   FROM {tables}{view} l WHERE l.{key} = {norm.format(arg=f'{name}.{key}')}),
  named_struct('latitude', CAST({point[0]} AS DOUBLE), 'longitude', CAST({point[1]} AS DOUBLE)))
""")
    fallback = f"named_struct('temperature_in_celsius', CAST({FALLBACK[0]} AS DOUBLE), 'precipitation_mm', CAST({FALLBACK[1]} AS DOUBLE), 'precipitation', '{FALLBACK[2]}')"
    for name, args, service, day in [
        ("get_weather", "latitude DOUBLE, longitude DOUBLE, dtday STRING", "forecast", "dtday"),
        ("get_historical_weather", "latitude DOUBLE, longitude DOUBLE, start_date STRING, end_date STRING", "history",
         "CASE WHEN try_to_date(end_date, 'yyyy-MM-dd') >= try_to_date(start_date, 'yyyy-MM-dd') THEN start_date END"),
    ]:
        spark.sql(f"""
CREATE OR REPLACE {create}{name}({args})
RETURNS STRUCT<temperature_in_celsius: DOUBLE, precipitation_mm: DOUBLE, precipitation: STRING>
COMMENT 'Daily maximum temperature, precipitation and rain flag from the stored {service} table; a fallback record when none is stored.'
RETURN coalesce(
  (SELECT max_by(named_struct('temperature_in_celsius', w.temperature_in_celsius, 'precipitation_mm', w.precipitation_mm,
                              'precipitation', w.precipitation), w.fetch_id)
   FROM {tables}daily_weather w
   WHERE w.service = '{service}'
     AND CAST(round(w.latitude * 10000000) AS BIGINT) = TRY_CAST(round({name}.latitude * 10000000) AS BIGINT)
     AND CAST(round(w.longitude * 10000000) AS BIGINT) = TRY_CAST(round({name}.longitude * 10000000) AS BIGINT)
     AND w.day = CASE WHEN ({day}) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({day}, 'yyyy-MM-dd') END),
  {fallback})
""")


def _text_of(field: str) -> str:
    """SQL for a member of the JSON object ``e``: a string as is, null as NULL, any other value as compact JSON."""
    value = f"try_variant_get(e, '$.{field}', 'variant')"
    return f"""CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get(e, '$.{field}', 'string')
                 WHEN schema_of_variant({value}) <> 'VOID' THEN to_json({value}) END AS {field}"""


def register_invoice_function(spark: SparkSession, model: Model | str) -> None:
    """Create the SQL table function ``extract_features_nfe(document)``.

    ``model`` maps a list of prompts to a list of answers, or names an SQL
    function from a document's text to the answer.  An answer must be one
    strict JSON value: an object, or an array of objects and nulls; others give
    no rows.  A marker behind the answer shows that nothing else follows it.
    """
    if not isinstance(model, str):
        spark.udf.register("invoice_model_answer", answer_function(model))
        model = "invoice_model_answer"
    _create_invoice_function(spark, "TEMPORARY FUNCTION ", model)


def _create_invoice_function(spark: SparkSession, create: str, model: str) -> None:
    spark.sql(f"""
CREATE OR REPLACE {create}extract_features_nfe(document STRING)
RETURNS TABLE (nome STRING, cpf STRING, produtos STRING)
COMMENT 'Buyer name, CPF and products of an electronic invoice, from the text of its document.'
RETURN SELECT inline(records) FROM (
  SELECT CASE WHEN forall(items, e -> coalesce(schema_of_variant(e), 'VOID') RLIKE '^(OBJECT|VOID)') THEN
           transform(items, e -> struct({_text_of("nome")}, {_text_of("cpf")}, {_text_of("produtos")})) END AS records
  FROM (
    SELECT CASE WHEN schema_of_variant(parts[0]) LIKE 'OBJECT%' THEN array(parts[0])
                WHEN schema_of_variant(parts[0]) LIKE 'ARRAY%' THEN try_variant_get(parts[0], '$', 'array<variant>') END AS items
    FROM (
      SELECT try_variant_get(try_parse_json(concat('[', answer, '\n,"end of answer"]')), '$', 'array<variant>') AS parts
      FROM (SELECT regexp_replace(CASE WHEN document <> '' THEN {model}(document) END, '^\\s+|\\s+$', '') AS answer)
    )
    WHERE size(parts) = 2 AND try_variant_get(parts[1], '$', 'string') = 'end of answer'
  )
)
""")
