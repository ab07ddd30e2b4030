"""Calls to remote services and models, one per distinct key, in Arrow batches.

Network access stays in these two steps; everything downstream reads the
stored responses.  Each distinct key (or distinct document text) is sent
once.  A lazy plan runs again on every action and task retry, so callers
should write the returned DataFrame to a table before using it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.operators.invoices import has_document, text_key

# Service address templates; %s receives the URL-encoded key.
CEP_URL = "https://cep.awesomeapi.com.br/json/%s"
MX_POSTAL_URL = "https://api.zippopotam.us/MX/%s"
_DAILY = "/v1/forecast?latitude=%s&longitude=%s&start_date=%s&end_date=%s&daily=temperature_2m_max,precipitation_sum&timezone=America/Sao_Paulo"
FORECAST_URL = "https://api.open-meteo.com" + _DAILY
HISTORY_URL = "https://historical-forecast-api.open-meteo.com" + _DAILY

Transport = Callable[[str], tuple]


def code_url(template: str, code: Column) -> Column:
    """The service URL for a postal code; NULL for a NULL code, so that it is never sent."""
    return F.when(code.isNotNull(), F.format_string(template, F.url_encode(code)))


def weather_url(template: str, lat: Column, lon: Column, start: Column, end: Column) -> Column:
    """The weather URL for a place and date range; NULL when any part is NULL."""
    parts = [lat.cast("string"), lon.cast("string"), F.url_encode(start), F.url_encode(end)]
    known = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull() & parts[3].isNotNull()
    return F.when(known, F.format_string(template, *parts))


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fetch_responses(keys: DataFrame, url: Column, transport: Transport, partitions: int | None = None) -> DataFrame:
    """One GET per distinct row of ``keys``: the key columns plus url, status, body and fetched_at.

    ``transport`` maps a URL to ``(status, body)`` and must time out on its
    own; an exception counts as a transport failure and gives NULL status and
    body.  NULL URLs (from NULL keys) are not sent.  The distinct keys are
    spread over ``partitions`` tasks, or as many as the session's shuffles
    have, so that calls run in parallel.
    """
    todo = keys.distinct().withColumn("url", url).where(F.col("url").isNotNull())
    todo = todo.repartition(partitions or _tasks(todo))
    schema = T.StructType(
        todo.schema.fields + [T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())]
    )

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for u in pdf["url"]:
                try:
                    status, body = transport(u)
                except Exception:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
            yield pdf.assign(status=pd.array(statuses, dtype="Int32"), body=bodies)

    return todo.mapInPandas(call, schema).withColumn("fetched_at", F.current_timestamp())


# The extraction prompt: instructions before the document and after it.
PROMPT_PREFIX = (
    "Você extrai dados de notas fiscais eletrônicas a partir do texto do documento. "
    "Responda somente com JSON, sem comentários e sem blocos de código: uma lista de objetos "
    'no formato [{"nome": string, "cpf": string, "produtos": [string]}], em que nome é o nome do '
    "comprador, cpf o seu CPF e produtos os nomes dos produtos, sem quantidades nem preços.\n"
    "Documento:\n"
)
PROMPT_SUFFIX = "\nFim do documento."

Model = Callable[[list[str]], list[str]]


def prompt_for(document: Column) -> Column:
    return F.concat(F.lit(PROMPT_PREFIX), document, F.lit(PROMPT_SUFFIX))


def answer_function(model: Model):
    """``model`` as a function of a column of document texts; NULL and empty texts are not sent and get NULL."""

    @F.pandas_udf("string")
    def answer(documents: pd.Series) -> pd.Series:
        asked = documents[documents.notna() & (documents != "")]
        answers = model([PROMPT_PREFIX + d + PROMPT_SUFFIX for d in asked]) if len(asked) else []
        return pd.Series(list(answers), index=asked.index, dtype=object).reindex(documents.index, fill_value=None)

    return answer


def infer_answers(docs: DataFrame, model: Model, model_name: str = "caller-model", partitions: int | None = None) -> DataFrame:
    """Ask ``model`` once per distinct document text; every document gets its text's answer.

    ``model`` maps a batch of prompts to a batch of answers (same length);
    its exceptions fail the job.  NULL and empty documents are not sent and
    get a NULL answer.  Output: doc_id, model, answer.
    """
    texts = (
        docs.where(has_document())
        .groupBy(text_key().alias("text_sha256"))
        .agg(F.min("doc_id").alias("doc_id"))
        .join(docs.select("doc_id", "document"), "doc_id")
        .select("text_sha256", prompt_for(F.col("document")).alias("prompt"))
    )
    texts = texts.repartition(partitions or _tasks(texts))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = list(model(pdf["prompt"].tolist())) if len(pdf) else []
            if len(answers) != len(pdf):
                raise ValueError("the model returned a different number of answers than prompts")
            yield pd.DataFrame({"text_sha256": pdf["text_sha256"], "answer": answers})

    answers = texts.mapInPandas(ask, "text_sha256 string, answer string")
    keyed = docs.select("doc_id", F.when(has_document(), text_key()).alias("text_sha256"))
    return keyed.join(answers, "text_sha256", "left").select(
        "doc_id", F.lit(model_name).alias("model"), "answer"
    )
