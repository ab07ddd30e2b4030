"""Schemas of the stored tables, declared rather than inferred.

Every job reads its input through :func:`read_table` so that a file with an
unexpected column type fails at the scan instead of deep inside a plan, and so
that only the columns a job selects are read (Parquet column pruning).
Flight times are local wall-clock values without a zone (``TIMESTAMP_NTZ``);
``*_at`` and ``registrado_em`` columns are instants (``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLIGHT_FEED = _schema(
    ("registro_id", _L),
    ("sigla_icao_empresa_aerea", _S),
    ("empresa_aerea", _S),
    ("numero_voo", _S),
    ("sigla_icao_aeroporto_origem", _S),
    ("desc_aeroporto_origem", _S),
    ("partida_prevista", _NTZ),
    ("partida_real", _NTZ),
    ("sigla_icao_aeroporto_destino", _S),
    ("desc_aeroporto_destino", _S),
    ("chegada_prevista", _NTZ),
    ("chegada_real", _NTZ),
    ("situacao_voo", _S),
    ("justificativa", _S),
    ("registrado_em", _TS),
)

WEATHER_RESPONSES = _schema(
    ("fetch_id", _L), ("service", _S), ("latitude", _D), ("longitude", _D),
    ("start_date", _S), ("end_date", _S), ("fetched_at", _TS), ("status", _I), ("body", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "flights_br": FLIGHT_FEED,
    "flights_mx": FLIGHT_FEED,
    "flight_searches": _schema(
        ("search_id", _L), ("called_at", _TS), ("market", _S), ("start_date", _S),
        ("end_date", _S), ("origem", _S), ("destino", _S),
    ),
    "cep_fetches": _schema(
        ("fetch_id", _L), ("cep", _S), ("fetched_at", _TS), ("status", _I), ("body", _S),
    ),
    "mx_postal_fetches": _schema(
        ("fetch_id", _L), ("postalcode", _S), ("fetched_at", _TS), ("status", _I), ("body", _S),
    ),
    "weather_fetches": WEATHER_RESPONSES,
    "airport_weather_fetches": WEATHER_RESPONSES,
    "airports": _schema(
        ("airport_id", _L), ("icao_code", _S), ("name", _S), ("country", _S),
        ("latitude", _D), ("longitude", _D), ("time_zone", _S),
    ),
    "invoice_docs": _schema(
        ("doc_id", _L), ("received_at", _TS), ("file_name", _S), ("document", _S),
    ),
    "model_replies": _schema(
        ("reply_id", _L), ("doc_id", _L), ("model", _S), ("answered_at", _TS), ("answer", _S),
    ),
    "customer_requests": _schema(
        ("request_id", _L), ("opened_at", _TS), ("country", _S), ("cep", _S),
        ("postalcode", _S), ("latitude", _D), ("longitude", _D), ("travel_day", _S),
        ("range_start", _S), ("range_end", _S), ("origin", _S), ("destination", _S),
        ("doc_id", _L), ("message", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream of table ``name``.

    The schema is always declared: a streaming file source cannot infer it
    safely.  ``files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
