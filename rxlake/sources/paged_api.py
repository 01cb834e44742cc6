"""A Spark data source over the paged record API.

``spark.read.format("paged_records")`` reads one release from a
datastore-search style API: the driver asks once for the record count
(``limit=1, include_total=true``) and plans one partition per page range;
executors fetch their ranges in parallel. A partition keeps requesting until
its range is full, so a reply shorter than asked for does not lose records;
an empty reply before the range is full, or an HTTP error after retries,
fails the read instead of returning a silently short table.

Record fields are returned as text exactly as they appear in the reply (see
:mod:`rxlake.sources.api`), plus the record's ``_id`` as ``record_id``.

Options: ``base_url``, ``resource_id``, ``page_size`` (default 100000),
``columns`` (comma-separated field names; default every field of the release's
first record, and the nine feed fields), ``timeout`` seconds and ``retries``.
As many pages are requested at once as the session runs tasks.
"""

from __future__ import annotations

import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rxlake.schema import API_FIELDS
from rxlake.sources.api import decode_body

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HttpTransport:
    """GET ``<base_url>/datastore_search`` with query parameters."""

    def __init__(self, options: dict):
        self.base_url = options["base_url"].rstrip("/")
        self.timeout = float(options.get("timeout", 60))
        self.retries = int(options.get("retries", 2))

    def get(self, params: dict) -> str:
        url = f"{self.base_url}/datastore_search?{urllib.parse.urlencode(params)}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as reply:
                    return reply.read().decode("utf-8")
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(min(30.0, 2.0 ** attempt))
        raise RuntimeError("unreachable")


class PageRange(InputPartition):
    def __init__(self, offset: int, count: int):
        super().__init__((offset, count))
        self.offset = offset
        self.count = count


class PagedRecordsReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType, transport, total: int):
        self.resource_id = options["resource_id"]
        self.page_size = int(options.get("page_size", 100000))
        self.columns = tuple(f.name for f in schema.fields if f.name != "record_id")
        self.transport = transport
        self.total = total

    def partitions(self):
        return [PageRange(o, min(self.page_size, self.total - o))
                for o in range(0, self.total, self.page_size)]

    def read(self, partition: PageRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            # A release without records plans no pages.
            return
        got = 0
        while got < partition.count:
            offset, left = partition.offset + got, partition.count - got
            page = decode_body(self.transport.get(
                {"resource_id": self.resource_id, "offset": offset, "limit": left}), self.columns)
            records = None if page is None else page["records"]
            if not records:
                raise RuntimeError(f"empty page at offset {offset} of {self.resource_id} "
                                   f"before its total {self.total}")
            records = records[:left]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["record_id"] for r in records], pa.int64()),
                 *[pa.array([r[c] for r in records], pa.string()) for c in self.columns]],
                ["record_id", *self.columns])
            got += len(records)


class PagedRecordsSource(DataSource):
    """``format("paged_records")``: one release of the paged record API."""

    transport = HttpTransport

    @classmethod
    def name(cls) -> str:
        return "paged_records"

    def _first_record(self) -> dict:
        """The reply to a request for the record count, which also holds the first record."""
        resource_id = self.options["resource_id"]
        page = decode_body(self.transport(self.options).get(
            {"resource_id": resource_id, "limit": 1, "include_total": "true"}), None)
        if page is None or page["total"] is None:
            raise ValueError(f"no record count for {resource_id}")
        return page

    def schema(self) -> T.StructType:
        if "columns" in self.options:
            names = [c.strip() for c in self.options["columns"].split(",")]
        else:
            found = [f for r in self._first_record()["records"] or [] for f in r
                     if f != "record_id" and not f.endswith("__kind")]
            names = list(dict.fromkeys([*API_FIELDS, *found]))
        return T.StructType([T.StructField("record_id", T.LongType())]
                            + [T.StructField(c, T.StringType()) for c in names])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        options = dict(self.options)
        return PagedRecordsReader(options, schema, self.transport(options), self._first_record()["total"])


def paged_api_scan(spark: SparkSession, base_url: str, resource_id: str, page_size: int = 100000,
                   source: type[PagedRecordsSource] = PagedRecordsSource, **options: str) -> DataFrame:
    """Read one release from the paged record API as a DataFrame of text fields.

    ``source`` may be a subclass with another ``transport``.
    """
    spark.dataSource.register(source)
    return (spark.read.format(source.name()).option("base_url", base_url)
            .option("resource_id", resource_id).option("page_size", str(page_size))
            .options(**{k: str(v) for k, v in options.items()}).load())
