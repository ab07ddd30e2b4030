"""The postal-code and weather services as a Spark data source, for a few keys at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from enrichkit.sources.tables import SCHEMAS


def service_source(transport: Callable[[str], tuple], urls: dict[str, str], name: str = "service_responses") -> type[DataSource]:
    """A data source that calls a service once for each key and returns rows in the form of its response table.

    Register it with ``spark.dataSource.register`` and read it like a table::

        spark.read.format("service_responses").option("table", "cep_fetches").option("keys", "01310900;20040020").load()

    ``table`` is one of ``urls``, which gives the address template of each response table.  A key is a
    postal code, or ``latitude,longitude,start_date,end_date``.  Keys are read by up to ``tasks`` tasks (8
    if not given); ``transport`` maps an address to status and body, and a failed call gives NULL for both.
    ``fetch_id`` counts the keys from the option ``first_id``, or 1.  For whole tables of keys, use the fetch jobs.
    """

    class Reader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.table, self.first = options["table"], int(options.get("first_id", 1))
            self.keys = list(dict.fromkeys(filter(None, options.get("keys", "").split(";"))))
            self.tasks = int(options.get("tasks", 8))

        def partitions(self) -> list[InputPartition]:
            return [InputPartition(i) for i in range(max(1, min(self.tasks, len(self.keys))))]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            for i in range(partition.value, len(self.keys), self.tasks):
                parts = self.keys[i].split(",")
                try:
                    status, body = transport(urls[self.table] % tuple(quote(p, safe="") for p in parts))
                except Exception:  # whatever a transport raises is a failed call
                    status, body = None, None
                at = datetime.now(timezone.utc)
                if len(parts) == 4:
                    service = "history" if "histor" in urls[self.table] else "forecast"
                    yield self.first + i, service, float(parts[0]), float(parts[1]), parts[2], parts[3], at, status, body
                else:
                    yield self.first + i, parts[0], at, status, body

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return SCHEMAS[self.options["table"]]

        def reader(self, schema) -> DataSourceReader:
            return Reader(dict(self.options))

    return Source
