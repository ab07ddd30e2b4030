"""Invoice extraction jobs over stored documents and model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.codes import cpf_digits
from enrichkit.functions.dates import utc_date
from enrichkit.operators import invoices as inv
from enrichkit.operators import product_names
from enrichkit.sources import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_docs")


def outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.reply_outcomes(_docs(spark, base_dir), read_table(spark, base_dir, "model_replies"))


def extracted(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.records_of(outcomes(spark, base_dir))


def extract_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer name, CPF and products per record of each document's latest reply."""
    return extracted(spark, base_dir)


def lost_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that yield no record, with the reason."""
    return inv.lost_documents(outcomes(spark, base_dir))


def reply_parse_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: what its latest reply yields, rows extracted and reply count."""
    return inv.parse_outcome_report(outcomes(spark, base_dir))


def invoice_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product name of each extracted record."""
    return inv.product_names(extracted(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty product names found in the most invoices."""
    return inv.top_products(invoice_products(spark, base_dir), 20)


def canonical_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product name with the most frequent spelling among its variants."""
    return product_names.canonical_names(inv.documents_per_name(invoice_products(spark, base_dir)))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequently mentioned product names with their mention counts."""
    return inv.frequent_products(invoice_products(spark, base_dir))


def _with_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracted(spark, base_dir).join(_docs(spark, base_dir), "doc_id")


def buyer_invoice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices per buyer CPF with first and last receipt times."""
    return inv.buyer_counts(_with_docs(spark, base_dir))


def approx_distinct_buyers(spark: SparkSession, base_dir: str, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++) and the exact document count.

    Documents are made distinct first.  A distinct count beside the estimate
    would keep one sketch, about 100 KB, for every document instead of one
    for every month.
    """
    rows = _with_docs(spark, base_dir).withColumn("cpf_digits", cpf_digits("cpf")).where(F.col("cpf_digits").isNotNull())
    month = F.trunc(utc_date("received_at"), "month")
    documents = rows.groupBy(month.alias("month"), "doc_id").agg(F.collect_set("cpf_digits").alias("buyers"))
    return documents.select("month", F.posexplode("buyers").alias("n", "buyer")).groupBy("month").agg(
        F.approx_count_distinct("buyer", rsd).cast("double").alias("buyers"),
        F.count_if(F.col("n") == 0).alias("documents"),
    )


def invoice_field_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each extracted record checked against its document text."""
    return inv.field_checks(_with_docs(spark, base_dir))


def distinct_invoice_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One representative document per distinct text, so each text is sent to the model once."""
    return inv.distinct_texts(_docs(spark, base_dir)).select("doc_id", "copies", F.col("chars").cast("int").alias("chars"))


def invoice_reply_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct texts that still need a model call."""
    with_text = outcomes(spark, base_dir).join(_docs(spark, base_dir).select("doc_id", "document"), "doc_id")
    return inv.reply_backlog(with_text)


def extraction_accuracy_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the printed products each language model's replies name, and how many they add."""
    return inv.accuracy_by_model(_docs(spark, base_dir), read_table(spark, base_dir, "model_replies"))
