"""The paged record API's reply log: decoding pages into raw record rows.

A reply body is ``{"success": ..., "result": {"total", "records": [...]}}``.
Record fields keep their text exactly as written in the body: a JSON string
without its quotes, a JSON number as its literal (``202506``, ``5``,
``860.6``). Spark's JSON readers re-print numbers (``1e-05`` becomes
``1.0E-5``, ``5317.0`` can lose its fraction), so bodies are decoded by an
Arrow-batched pandas UDF that keeps number literals as text and records how
each value arrived. Everything else (choosing replies, exploding records,
coverage, gaps) is Spark work.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.functions.joins import join_keys
from rxlake.schema import API_FIELDS

# The decoder runs in Python workers; ship this module's code with the UDF
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text of reply bodies that a worker decodes at once, and that it is sent at once.
PART_CHARACTERS = 1 << 20
BATCH_BYTES = 4 << 20

# How a field arrived in a record.
NUMBER, STRING, NULL, ABSENT = "number", "string", "null", "absent"

RECORD_TYPE = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in API_FIELDS]
    + [T.StructField(f"{f}__kind", T.StringType()) for f in API_FIELDS]
)
PAGE_TYPE = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("records", T.ArrayType(RECORD_TYPE)),
])


class _Literal(str):
    """A JSON number kept as the text it was written as."""


def _text(v) -> str:
    """A field's value as text: a string as it is, anything else as JSON with its numbers as written."""
    def written(x) -> str:
        if isinstance(x, _Literal):
            return str(x)
        if isinstance(x, dict):
            return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {written(y)}" for k, y in x.items()) + "}"
        return f"[{', '.join(map(written, x))}]" if isinstance(x, list) else json.dumps(x, ensure_ascii=False)

    return str(v) if isinstance(v, str) else written(v)


def _as_long(v) -> int | None:
    try:
        d = float(v)
        return int(d) if d.is_integer() else None
    except (TypeError, ValueError, OverflowError):
        return None


def _result(body: str | None) -> dict | None:
    """The result object of a reply body, with number literals kept as text."""
    try:
        doc = json.loads(body or "", parse_int=_Literal, parse_float=_Literal, parse_constant=_Literal)
    except ValueError:
        return None
    result = doc.get("result") if isinstance(doc, dict) else None
    return result if isinstance(result, dict) else None


def decode_body(body: str | None, fields: tuple[str, ...] | None = API_FIELDS) -> dict | None:
    """One reply body as ``{"total", "records"}``; None when it is not a result.

    Records carry the given ``fields``, or with None every field they hold.
    """
    result = _result(body)
    if result is None:
        return None
    total = _as_long(result.get("total")) if result.get("total") is not None else None
    recs = result.get("records")
    if not isinstance(recs, list):
        return {"total": total, "records": None}
    out = []
    for r in recs:
        if not isinstance(r, dict):
            continue
        row = {"record_id": _as_long(r.get("_id"))}
        for f in (k for k in r if k != "_id") if fields is None else fields:
            if f not in r:
                row[f], row[f + "__kind"] = None, ABSENT
            else:
                v = r[f]
                if v is None:
                    row[f], row[f + "__kind"] = None, NULL
                elif isinstance(v, _Literal):
                    row[f], row[f + "__kind"] = str(v), NUMBER
                elif isinstance(v, str):
                    row[f], row[f + "__kind"] = v, STRING
                else:
                    row[f], row[f + "__kind"] = _text(v), STRING
        out.append(row)
    return {"total": total, "records": out}


def _small_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Reply bodies in parts of about ``PART_CHARACTERS``.

    Decoded records take many times the memory of their text, so a worker holds those of
    one part at a time.
    """
    for bodies in batches:
        part = [end // PART_CHARACTERS for end in accumulate(len(b or "") for b in bodies)]
        for _, few in bodies.groupby(part):
            yield few


def _once(decode):
    """A decoder that Spark doesn't run again to test its result: it repeats only deterministic functions."""
    return decode.asNondeterministic()


@_once
@F.pandas_udf(PAGE_TYPE)
def decode_page(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode reply bodies into (total, records); records is NULL when absent."""
    for bodies in _small_parts(batches):
        decoded = [decode_body(b) for b in bodies]
        yield pd.DataFrame({
            "total": [None if d is None else d["total"] for d in decoded],
            "records": [None if d is None else d["records"] for d in decoded],
        })


_FIELD_TYPE = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
_OPEN_RECORD_TYPE = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("fields", T.ArrayType(_FIELD_TYPE))])
OPEN_PAGE_TYPE = T.StructType([T.StructField("records", T.ArrayType(_OPEN_RECORD_TYPE))])


@_once
@F.pandas_udf(OPEN_PAGE_TYPE)
def decode_open_page(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode reply bodies into records that keep every field with a value, whatever its name."""
    def records(body: str | None) -> list[dict] | None:
        held = (_result(body) or {}).get("records")
        if not isinstance(held, list):
            return None
        return [{"record_id": _as_long(r.get("_id")),
                 "fields": [{"name": k, "value": _text(v)} for k, v in r.items() if v is not None]}
                for r in held if isinstance(r, dict)]

    for bodies in _small_parts(batches):
        yield pd.DataFrame({"records": [records(body) for body in bodies]})


def is_page(replies: DataFrame) -> Column:
    """A page request: not the count probe."""
    return F.coalesce(~F.col("include_total"), F.lit(True))


def ok(replies: DataFrame) -> Column:
    return F.col("http_status") == 200


def _short_batches(replies: DataFrame) -> DataFrame:
    """``replies``, after setting the size of the session's Arrow batches to ``BATCH_BYTES``.

    A Python worker holds a whole batch, by default 64 MB of replies.
    """
    replies.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return replies


def with_pages(replies: DataFrame, decode=decode_page) -> DataFrame:
    """The reply log with status-200 page bodies decoded into a ``page`` column.

    Other replies get a NULL page; bodies are kept only for count probes,
    whose totals are read later. A log that already has ``page`` is returned
    as it is, so a decoded log can be stored once and reused.
    """
    if "page" in replies.columns:
        return replies
    cond = is_page(replies) & ok(replies)
    return _short_batches(replies).select(
        "request_id", "run_id", "resource_id", "req_offset", "req_limit", "include_total",
        "requested_at", "http_status",
        F.when(F.col("include_total"), F.col("body")).alias("body"),
        decode(F.when(cond, F.col("body"))).alias("page"))


def decoded_pages(replies: DataFrame) -> DataFrame:
    """Status-200 page replies whose body carries a records array, decoded."""
    return with_pages(replies.where(is_page(replies) & ok(replies))).where(F.col("page.records").isNotNull()).select(
        "request_id", "run_id", "resource_id", "req_offset", "req_limit", "requested_at", "page")


def counted_pages(replies: DataFrame) -> DataFrame:
    """The latest decoded page reply per run and offset (ties: highest request_id)."""
    w = Window.partitionBy("run_id", "req_offset").orderBy(
        F.col("requested_at").desc(), F.col("request_id").desc())
    return (decoded_pages(replies).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).drop("_n"))


def numbered_pages(pages: DataFrame) -> DataFrame:
    """Add ``batch_num``: the place of each counted page in its run, from 1, by offset.

    Only run and offset are sorted; the pages themselves join their numbers.
    """
    by_offset = Window.partitionBy("run_id").orderBy("req_offset")
    numbers = pages.select("run_id", "req_offset").withColumn(
        "batch_num", F.row_number().over(by_offset).cast("int"))
    return join_keys(pages, numbers, ["run_id", "req_offset"])


def page_records(pages: DataFrame, kinds: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of the given decoded pages, fields as text.

    ``keep`` names further columns of the pages to repeat on their records.
    """
    rec = pages.select("run_id", "resource_id", "request_id", "req_offset", "requested_at", *keep,
                       F.explode("page.records").alias("r"))
    cols = ["run_id", "resource_id", F.col("r.record_id").alias("record_id")]
    cols += [F.col(f"r.{f}").alias(f) for f in API_FIELDS]
    if kinds:
        cols += [F.col(f"r.{f}__kind").alias(f"{f}__kind") for f in API_FIELDS]
        cols += ["request_id", "req_offset", "requested_at"]
    return rec.select(*cols, *keep)


def api_records(replies: DataFrame) -> DataFrame:
    """Raw record rows of the counted page replies, one text column per field."""
    return page_records(counted_pages(replies))


def advertised_totals(replies: DataFrame) -> DataFrame:
    """Per run: ``result.total`` of its latest status-200 count probe.

    Probe bodies hold one record, so the total is read with Spark's own JSON
    path function.
    """
    probes = replies.where(F.col("include_total") & ok(replies)).select(
        "run_id", "requested_at", "request_id",
        F.get_json_object("body", "$.result.total").try_cast("long").alias("total"))
    w = Window.partitionBy("run_id").orderBy(F.col("requested_at").desc(),
                                             F.col("request_id").desc())
    return (probes.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select("run_id", F.col("total").alias("advertised_total")))
