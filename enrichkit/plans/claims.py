"""Customer claims: matching requests to disrupted flights and gathering evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.codes import cpf_digits
from enrichkit.functions.dates import strict_date
from enrichkit.functions.flights import airport, disruption_kind, is_disrupted
from enrichkit.operators import current as cur
from enrichkit.operators import invoices as inv
from enrichkit.operators.components import component_labels
from enrichkit.plans.flights import current_flights_both
from enrichkit.plans.invoices import invoice_products
from enrichkit.plans.places import cep_lookup, daily_weather, enrich_customer_requests, enrich_requests
from enrichkit.session import stored
from enrichkit.sources import read_table


def match_requests(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Disrupted current flights on each request's route and travel day.

    An equi-join on (origin, destination, day): both sides are keyed the same
    way, so no request is compared with flights of other routes or days.
    """
    req = requests.select(
        "request_id",
        airport("origin").alias("o"),
        airport("destination").alias("d"),
        strict_date("travel_day").alias("day"),
    ).where(F.col("day").isNotNull())
    flights = current.where(is_disrupted()).select(
        airport("sigla_icao_aeroporto_origem").alias("o"),
        airport("sigla_icao_aeroporto_destino").alias("d"),
        F.to_date("partida_prevista").alias("day"),
        "airline_code",
        "numero_voo",
        "partida_prevista",
        disruption_kind().alias("kind"),
    )
    return req.join(flights, ["o", "d", "day"]).select("request_id", "airline_code", "numero_voo", "partida_prevista", "kind")


def request_flight_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disrupted flights (both markets) matching each request's route and travel day."""
    current = current_flights_both(spark, base_dir, cur.REPORT_COLUMNS)
    return match_requests(read_table(spark, base_dir, "customer_requests"), current)


def request_claim_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a disrupted flight, rain at the place and an invoice support each request's claim, and the rule that fails.

    The default weather record says rain too, but only stored weather counts.
    """
    requests = read_table(spark, base_dir, "customer_requests").select("request_id", "doc_id")
    rain = enrich_customer_requests(spark, base_dir).where("weather_status = 'hit' AND precipitation = 'yes'")
    proofs = {
        "flight_ok": request_flight_matches(spark, base_dir).select("request_id"),
        "weather_ok": rain.select("request_id"),
        "invoice_ok": invoice_products(spark, base_dir).select("doc_id"),
    }
    for name, ids in proofs.items():
        proven = ids.distinct().withColumn(name, F.lit(True))
        requests = requests.join(proven, ids.columns, "left").withColumn(name, F.coalesce(name, F.lit(False)))
    failed = F.when(~F.col("flight_ok"), "flight").when(~F.col("weather_ok"), "weather").when(~F.col("invoice_ok"), "invoice")
    return requests.select("request_id", *proofs, failed.isNull().alias("eligible"), failed.alias("failed_rule"))


def claim_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request with a disrupted matching flight: flight counts, travel-day weather and product count."""
    matches = request_flight_matches(spark, base_dir).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("disrupted_flights"),
        F.max((F.col("kind") == "cancelled").cast("int")).cast("boolean").alias("any_cancelled"),
    )
    # Only the requests with a match are enriched, and only their invoices are read.
    requests = stored(read_table(spark, base_dir, "customer_requests").join(matches, "request_id"), "matched-requests")
    enriched = enrich_requests(requests, cep_lookup(spark, base_dir), daily_weather(spark, base_dir)).select(
        "request_id", "geo_status", "temperature_in_celsius", "precipitation", "weather_status"
    )
    docs, replies = (
        read_table(spark, base_dir, name).join(requests.select("doc_id"), "doc_id", "left_semi") for name in ("invoice_docs", "model_replies")
    )
    products = inv.product_names(inv.extract_invoices(docs, replies)).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_products"))
    return (
        requests.select("request_id", "doc_id", "disrupted_flights", "any_cancelled")
        .join(enriched, "request_id")
        .join(products, "doc_id", "left")
        .select(
            "request_id", "disrupted_flights", "any_cancelled", "geo_status", "temperature_in_celsius",
            "precipitation", "weather_status",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("n_products", F.lit(0))).cast("bigint").alias("products"),
        )
    )


def link_requests(requests: DataFrame, docs: DataFrame, replies: DataFrame) -> DataFrame:
    """Group the requests that name an invoice by what their invoices share: the document, its text or a buyer.

    Every document is linked to the smallest one with the same text or buyer, so a text sent
    thousands of times gives thousands of links, not all pairs.  Only documents that a request names link others.
    """
    named = stored(requests.where(F.col("doc_id").isNotNull()).select("request_id", "doc_id"), "invoice-requests")
    docs = stored(docs.join(named, "doc_id", "left_semi"), "named-invoices")
    records = inv.extract_invoices(docs, replies.join(named, "doc_id", "left_semi"))
    shared = docs.where(inv.has_document()).select("doc_id", inv.text_key().alias("shared")).unionByName(
        records.select("doc_id", cpf_digits("cpf").alias("shared")).where("shared IS NOT NULL")
    )
    shared = stored(shared, "shared-marks")
    first = shared.groupBy("shared").agg(F.min("doc_id").alias("b"))
    labels = component_labels(shared.join(first, "shared").select(F.col("doc_id").alias("a"), "b")).withColumnRenamed("node", "doc_id")
    grouped = stored(named.join(labels, "doc_id", "left").select("request_id", "doc_id", F.coalesce("label", "doc_id").alias("label")), "request-groups")
    groups = grouped.groupBy("label").agg(
        F.min("request_id").alias("group_id"), F.count("*").alias("requests"), F.count_distinct("doc_id").alias("documents")
    )
    return grouped.join(groups, "label").select("request_id", "group_id", "requests", "documents")


def linked_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that rest on the same invoice or buyer, to find purchases that support several claims."""
    return link_requests(*(read_table(spark, base_dir, name) for name in ("customer_requests", "invoice_docs", "model_replies")))
