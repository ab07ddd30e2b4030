"""Invoice field extraction from stored language-model replies.

A reply is meant to be JSON with the buyer's name (``nome``), taxpayer id
(``cpf``) and products (``produtos``).  Only the latest reply of a document
counts.  Its answer, trimmed, must be exactly one strict JSON value: an
object (one record) or an array of objects and nulls (one record each).
Prose, Markdown fences, single quotes, trailing text or truncation yield
nothing; such documents are listed as lost rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.codes import cpf_digits, digits_only
from enrichkit.functions.json import field, json_type, strict_json, text_or_json, trim_ws
from enrichkit.functions.text import nfc_lower
from enrichkit.session import stored

EXTRACT_COLUMNS = ["doc_id", "record_no", "reply_id", "nome", "cpf", "produtos"]


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per document: the reply with the latest ``answered_at`` (tie: greatest ``reply_id``) and the reply count."""
    latest = F.struct("answered_at", "reply_id", "answer")
    return replies.groupBy("doc_id").agg(
        F.max(latest).alias("_r"), F.count_distinct("reply_id").alias("replies")
    ).select("doc_id", F.col("_r.reply_id").alias("reply_id"), F.col("_r.answer").alias("answer"), "replies")


def _element_kind(e: Column) -> Column:
    return F.coalesce(json_type(e), F.lit("null"))


def with_parsed_answer(df: DataFrame, answer: str = "answer") -> DataFrame:
    """Add ``_v``, the answer parsed once as strict JSON.

    Parsing is the expensive step; keeping it in its own column means every
    later test reads the parsed value instead of parsing the text again.
    """
    return df.withColumn("_v", strict_json(trim_ws(F.col(answer))))


def parse_answer(answer: Column, v: Column | None = None) -> tuple[Column, Column]:
    """(outcome, records) for an answer text, given its parsed value ``v`` when already computed.

    outcome is 'null_answer', 'empty_array', 'records' or 'unparsed';
    records is an ARRAY<VARIANT> of objects or nulls when outcome is 'records'.
    """
    v = strict_json(trim_ws(answer)) if v is None else v
    t = json_type(v)
    items = F.try_variant_get(v, "$", "array<variant>")
    all_records = F.forall(items, lambda e: _element_kind(e).isin("object", "null"))
    outcome = (
        F.when(answer.isNull(), "null_answer")
        .when((t == "array") & (F.size(items) == 0), "empty_array")
        .when(t == "object", "records")
        .when((t == "array") & all_records, "records")
        .otherwise("unparsed")
    )
    records = F.when(outcome == "records", F.when(t == "object", F.array(v)).otherwise(items))
    return outcome, records


def has_document() -> Column:
    return F.col("document").isNotNull() & (F.length("document") > 0)


def reply_outcomes(docs: DataFrame, replies: DataFrame) -> DataFrame:
    """Every document with its outcome, parsed records and reply count.

    outcome: 'no_document' (NULL or empty text), 'no_reply', or the outcome
    of its latest reply.
    """
    outcome, records = parse_answer(F.col("answer"), F.col("_v"))
    joined = with_parsed_answer(docs.select("doc_id", "document").join(latest_replies(replies), "doc_id", "left"))
    return joined.select(
        "doc_id",
        "reply_id",
        F.when(~has_document(), "no_document").when(F.col("reply_id").isNull(), "no_reply").otherwise(outcome).alias("outcome"),
        records.alias("records"),
        F.coalesce(F.col("replies"), F.lit(0)).alias("replies"),
    )


def records_of(outcomes: DataFrame) -> DataFrame:
    """Flatten parsed records: one row per record with nome, cpf and produtos as text.

    Each record is turned into a struct of three strings before the array is
    exploded, so the explode moves plain strings rather than JSON values.
    """
    def as_text(r: Column) -> Column:
        return F.struct(*[text_or_json(field(r, k)).alias(k) for k in ("nome", "cpf", "produtos")])

    rows = outcomes.where(F.col("outcome") == "records").select(
        "doc_id", "reply_id", F.posexplode(F.transform("records", as_text)).alias("record_no", "r")
    )
    return rows.select(
        "doc_id", F.col("record_no").cast("int").alias("record_no"), "reply_id", "r.nome", "r.cpf", "r.produtos"
    )


def extract_invoices(docs: DataFrame, replies: DataFrame) -> DataFrame:
    """Extracted records: doc_id, record_no, reply_id, nome, cpf, produtos."""
    return records_of(reply_outcomes(docs, replies))


def lost_documents(outcomes: DataFrame) -> DataFrame:
    """Documents that yield no record, with reason 'no_document', 'no_reply' or 'unparsed'."""
    reason = F.when(F.col("outcome").isin("no_document", "no_reply"), F.col("outcome")).otherwise("unparsed")
    return outcomes.where(F.col("outcome") != "records").select("doc_id", reason.alias("reason"))


def parse_outcome_report(outcomes: DataFrame) -> DataFrame:
    """doc_id, outcome, records (rows the document yields) and replies."""
    return outcomes.select(
        "doc_id",
        "outcome",
        F.when(F.col("outcome") == "records", F.size("records")).otherwise(0).cast("int").alias("records"),
        F.col("replies").cast("bigint").alias("replies"),
    )


def product_names(extracted: DataFrame) -> DataFrame:
    """One row per product name of each record (doc_id, record_no, product_no, product).

    A products field holding a strict JSON array gives its string elements in
    order; any other text is split on commas.  Names are trimmed and empty
    ones dropped; repeats within a record stay.
    """
    v = F.col("_pv")
    items = F.try_variant_get(v, "$", "array<variant>")
    from_json = F.transform(
        F.filter(items, lambda e: _element_kind(e) == "string"), lambda e: F.try_variant_get(e, "$", "string")
    )
    names = F.when(json_type(v) == "array", from_json).otherwise(F.split(F.col("produtos"), ","))
    kept = F.filter(F.transform(names, lambda x: trim_ws(x)), lambda x: F.length(x) > 0)
    parsed = extracted.where(F.col("produtos").isNotNull()).withColumn("_pv", strict_json(trim_ws(F.col("produtos"))))
    return parsed.select(
        "doc_id", "record_no", F.posexplode(kept).alias("product_no", "product")
    ).select("doc_id", "record_no", F.col("product_no").cast("int").alias("product_no"), "product")


def _names_per_document(products: DataFrame) -> DataFrame:
    # Deduplicate in the JVM first so the Python normaliser sees each
    # (document, product text) pair once.
    pairs = products.select("doc_id", "product").distinct()
    return pairs.select("doc_id", nfc_lower("product").alias("name")).distinct()


def documents_per_name(products: DataFrame) -> DataFrame:
    """Every product name (NFC, lower case) with the number of documents that have it."""
    return _names_per_document(products).groupBy("name").agg(F.count(F.lit(1)).alias("documents"))


def top_products(products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` names (NFC, lower case) found in the most documents."""
    per_name = documents_per_name(products)
    order = [F.col("documents").desc(), F.col("name").asc()]
    top = per_name.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "name", "documents")


def frequent_products(products: DataFrame, support: float = 0.015) -> DataFrame:
    """Names mentioned in at least ``support`` of all mentions, with their mention counts.

    Mentions are counted per raw product text with map-side combining, the
    (much smaller) set of distinct texts is normalised, and counts are summed
    per name, so the counts are exact; a support of 1.5% lies between the
    2% that must be reported and the 1% that must not.
    """
    per_text = stored(products.groupBy("product").agg(F.count(F.lit(1)).alias("n")), "product-texts")
    per_name = per_text.select(nfc_lower("product").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("mentions"))
    total = per_text.agg(F.sum("n").alias("m"))
    return (
        per_name.join(F.broadcast(total), how="inner")
        .where(F.col("mentions") >= F.lit(support) * F.col("m"))
        .select("name", F.col("mentions").cast("bigint").alias("mentions"))
    )


def buyer_counts(extracted_with_docs: DataFrame) -> DataFrame:
    """Invoices per buyer CPF (digits only, 11 of them) with first and last receipt times."""
    rows = extracted_with_docs.withColumn("cpf_digits", cpf_digits("cpf")).where(F.col("cpf_digits").isNotNull())
    return rows.groupBy("cpf_digits").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.count(F.lit(1)).alias("records"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct(trim_ws(F.col("nome"))).alias("names"),
    )


def field_checks(extracted_with_docs: DataFrame) -> DataFrame:
    """CPF format, CPF present in the document, buyer name present in the document."""
    cpf_t = trim_ws(F.col("cpf"))
    digits = digits_only("cpf")
    nome_t = trim_ws(F.col("nome"))
    fmt_ok = cpf_t.rlike(r"^[0-9]{11}$") | cpf_t.rlike(r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}$")
    in_doc = (F.length(digits) == 11) & (F.instr(digits_only("document"), digits) > 0)
    name_in = (F.length(nome_t) > 0) & (F.instr(nfc_lower("document"), nfc_lower(nome_t)) > 0)
    return extracted_with_docs.select(
        "doc_id",
        "record_no",
        F.coalesce(fmt_ok, F.lit(False)).alias("cpf_format_ok"),
        F.coalesce(in_doc, F.lit(False)).alias("cpf_in_document"),
        F.coalesce(name_in & F.col("document").isNotNull(), F.lit(False)).alias("nome_in_document"),
    )


def text_key() -> Column:
    """SHA-256 of the document text: texts are grouped on 32 bytes instead of their full length."""
    return F.sha2(F.col("document"), 256)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One representative per distinct non-empty text: smallest doc_id, copies, length in code points."""
    return (
        docs.where(has_document())
        .groupBy(text_key().alias("text_sha256"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count(F.lit(1)).alias("copies"),
            F.max(F.length("document")).alias("chars"),
        )
    )


def reply_backlog(outcomes_with_docs: DataFrame) -> DataFrame:
    """Distinct texts no copy of which has a usable reply: doc_id, copies, reason."""
    settled = F.col("outcome").isin("records", "empty_array")
    return (
        outcomes_with_docs.where(has_document())
        .groupBy(text_key().alias("text_sha256"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count(F.lit(1)).alias("copies"),
            F.max(settled.cast("int")).alias("settled"),
            F.max((F.col("replies") > 0).cast("int")).alias("any_reply"),
        )
        .where(F.col("settled") == 0)
        .select("doc_id", "copies", F.when(F.col("any_reply") == 1, "unparsed").otherwise("no_reply").alias("reason"))
    )


def printed_products() -> Column:
    """The product names on the item lines of ``document``: a number, the name and ``QTD``, apart by white space."""
    item = r"^[0-9]+\s+(\S.*?)\s+QTD\s"
    lines = F.transform(F.split("document", r"\r?\n|\r"), lambda line: F.regexp_extract(trim_ws(line), item, 1))
    return F.filter(lines, lambda name: name != "")


def accuracy_by_model(docs: DataFrame, replies: DataFrame) -> DataFrame:
    """Per language model: how many of the products printed on invoices its replies name, and how many they add.

    Every reply is judged by itself, also one that a later reply replaced;
    those without a document text are left out.  A reply that gives no record
    names nothing, so the products printed on its invoice lower the recall.
    """
    texts = docs.where(has_document()).select("doc_id", "document")
    judged = replies.dropDuplicates(["reply_id"]).join(texts, "doc_id")
    outcome, records = parse_answer(F.col("answer"), F.col("_v"))
    # The functions on extracted records tell them apart by doc_id, which here is the reply's own id.
    own = with_parsed_answer(judged).select(F.col("reply_id").alias("doc_id"), "reply_id", outcome.alias("outcome"), records.alias("records"))
    extracted = stored(records_of(own), "records-by-reply")
    with_text = extracted.join(judged.select("reply_id", "document"), "reply_id")
    per_reply = field_checks(with_text).groupBy(F.col("doc_id").alias("reply_id")).agg(F.max(F.col("cpf_in_document").cast("int")).alias("cpf_found"))

    named = _names_per_document(product_names(extracted)).select(F.col("doc_id").alias("reply_id"), "name", F.lit(1).alias("named"))
    printed = texts.select("doc_id", F.explode(F.array_distinct(printed_products())).alias("name"))
    printed = printed.select("doc_id", nfc_lower("name").alias("name")).distinct()
    printed = replies.select("doc_id", "reply_id").distinct().join(printed, "doc_id").select("reply_id", "name", F.lit(1).alias("printed"))
    both = F.col("printed").isNotNull() & F.col("named").isNotNull()
    names = printed.join(named, ["reply_id", "name"], "full").groupBy("reply_id").agg(
        F.count("printed").alias("printed"), F.count(F.when(both, 1)).alias("found"), F.count(F.when(F.col("printed").isNull(), 1)).alias("extra")
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return (
        judged.select("reply_id", "model").join(per_reply, "reply_id", "left").join(names, "reply_id", "left")
        .groupBy("model")
        .agg(F.count("*").alias("replies"), F.count("cpf_found").alias("usable"), *[total(c) for c in ("printed", "found", "extra", "cpf_found")])
        .select(
            "model", "replies", "usable", "printed", "found", "extra",
            F.try_divide("found", "printed").alias("recall"), F.try_divide("found", F.col("found") + F.col("extra")).alias("precision"), "cpf_found",
        )
    )
