"""Ingest health: coverage of each run, ranges to refetch, field types, errors.

Coverage is computed without enumerating the ids ``1..total`` of a run: a
gap starts right after a received id (or at 1) whose successor was not
received, and ends right before a received id (or at ``total``) whose
predecessor was not received. Those boundary tests are anti-joins on
(run, id), so no task ever holds a whole run's ids in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.functions.values import is_decimal_text, period_month, period_year
from rxlake.schema import API_FIELDS, API_NUMERIC_FIELDS, BRONZE_TYPES, MONEY, MONEY_LIMIT
from rxlake.session import new_work_dir
from rxlake.sources import api
from rxlake.sources.bronze import write_folders, write_layout
from rxlake.sources.paged_api import paged_api_scan


def received_ids(replies: DataFrame) -> DataFrame:
    """Distinct record ids per run over all its status-200 page replies."""
    return (api.page_records(api.decoded_pages(replies)).select("run_id", "record_id")
            .where(F.col("record_id").isNotNull()).distinct())


def _runs(replies: DataFrame) -> DataFrame:
    return replies.groupBy("run_id").agg(F.first("resource_id", ignorenulls=True)
                                         .alias("resource_id"))


def missing_ranges(replies: DataFrame) -> DataFrame:
    """Maximal ranges of ids in ``1..advertised_total`` a run did not receive."""
    totals = api.advertised_totals(replies).where(F.col("advertised_total").isNotNull())
    got = received_ids(replies).join(totals, "run_id").where(
        F.col("record_id").between(1, F.col("advertised_total")))
    ids = got.select("run_id", F.col("record_id").alias("_id"))
    # Gap starts: id 1 when missing, and x + 1 for received x when x + 1 is missing.
    after = got.select("run_id", (F.col("record_id") + 1).alias("_id"), "advertised_total")
    first = totals.select("run_id", F.lit(1).cast("long").alias("_id"), "advertised_total")
    starts = (after.unionByName(first).where(F.col("_id") <= F.col("advertised_total"))
              .join(ids, ["run_id", "_id"], "left_anti").distinct()
              .select("run_id", F.col("_id").alias("pos"), F.lit(0).alias("_kind")))
    # Gap ends: total when missing, and y - 1 for received y when y - 1 is missing.
    before = got.select("run_id", (F.col("record_id") - 1).alias("_id"))
    last = totals.select("run_id", F.col("advertised_total").alias("_id"))
    ends = (before.unionByName(last).where(F.col("_id") >= 1)
            .join(ids, ["run_id", "_id"], "left_anti").distinct()
            .select("run_id", F.col("_id").alias("pos"), F.lit(1).alias("_kind")))
    return pair_bounds(starts, ends)


def pair_bounds(starts: DataFrame, ends: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Pair each gap start with its end; starts and ends alternate along a run.

    Pairing works within blocks of ``block`` ids, so a window never holds more
    than one block of a run: a start's end is the next boundary in its
    block, or, when the gap runs past the block, the first end of any later
    block, found from one row per block.
    """
    b = F.floor((F.col("pos") - 1) / block).cast("long")
    bounds = starts.unionByName(ends).withColumn("_block", b)
    w = Window.partitionBy("run_id", "_block").orderBy("pos", "_kind")
    starts_next = (bounds.withColumn("_next", F.lead("pos").over(w))
                   .where(F.col("_kind") == 0))
    # One row per block of a run that holds any boundary, with its first end
    # (NULL when it has none); the first end after a block is a suffix
    # minimum over these rows, which number total / block per run.
    per_block = bounds.groupBy("run_id", "_block").agg(
        F.min(F.when(F.col("_kind") == 1, F.col("pos"))).alias("_first_end"))
    later = Window.partitionBy("run_id").orderBy(F.col("_block").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    after_any = per_block.select("run_id", "_block",
                                 F.min("_first_end").over(later).alias("_end_after"))
    paired = starts_next.join(after_any, ["run_id", "_block"], "left")
    return paired.select("run_id", F.col("pos").alias("first_id"),
                         F.coalesce("_next", "_end_after").alias("last_id"))


def api_run_coverage(replies: DataFrame) -> DataFrame:
    """Per run: advertised total, records received, missing ids and failures."""
    totals = api.advertised_totals(replies)
    received = received_ids(replies).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("received"))
    in_range = received_ids(replies).join(totals, "run_id").where(
        F.col("record_id").between(1, F.col("advertised_total"))).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("_in"))
    gaps = missing_ranges(replies).groupBy("run_id").agg(F.min("first_id").alias("first_missing_id"))
    failed = replies.groupBy("run_id").agg(
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).cast("long")
        .alias("failed_requests"))
    out = (_runs(replies).join(totals, "run_id", "left").join(received, "run_id", "left")
           .join(in_range, "run_id", "left").join(gaps, "run_id", "left")
           .join(failed, "run_id", "left"))
    missing = F.when(F.col("advertised_total").isNotNull(),
                     F.greatest(F.col("advertised_total"), F.lit(0))
                     - F.coalesce(F.col("_in"), F.lit(0)))
    return out.select(
        "run_id", "resource_id", "advertised_total",
        F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"),
        missing.cast("long").alias("missing"),
        F.col("first_missing_id").cast("long").alias("first_missing_id"),
        F.coalesce(F.col("advertised_total").isNotNull() & (missing == 0), F.lit(False))
        .alias("complete"),
        "failed_requests")


def ingest_resume_plan(replies: DataFrame) -> DataFrame:
    """Id ranges each incomplete run still has to fetch; a restart asks from ``first_id - 1``."""
    ranges = missing_ranges(replies)
    return (ranges.join(_runs(replies), "run_id")
            .select("run_id", "resource_id", "first_id", "last_id",
                    (F.col("last_id") - F.col("first_id") + 1).cast("long").alias("n_records")))


def api_field_type_drift(replies: DataFrame) -> DataFrame:
    """Per run and field: how many values came as numbers, strings, nulls or not at all."""
    rec = api.page_records(api.counted_pages(replies), kinds=True)
    aggs = []
    for f in API_FIELDS:
        k = F.col(f"{f}__kind")
        aggs += [F.count_if(k == api.NUMBER).alias(f"{f}|n_number"),
                 F.count_if(k == api.STRING).alias(f"{f}|n_string"),
                 F.count_if(k == api.NULL).alias(f"{f}|n_null"),
                 F.count_if(k == api.ABSENT).alias(f"{f}|n_absent")]
        bad = ((k == api.STRING) & ~is_decimal_text(F.col(f))) if f in API_NUMERIC_FIELDS \
            else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{f}|n_unparsable_number"))
    g = rec.groupBy("run_id").agg(*aggs)
    measures = ("n_number", "n_string", "n_null", "n_absent", "n_unparsable_number")
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 *[F.col(f"`{f}|{m}`").cast("long").alias(m) for m in measures])
        for f in API_FIELDS]))
    return g.select("run_id", rows.alias("s")).select("run_id", "s.*")


def api_request_errors(replies: DataFrame) -> DataFrame:
    """Per run: requests, errors, timeouts, repeated page offsets and duration."""
    repeated = (replies.where(api.is_page(replies)).groupBy("run_id", "req_offset")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("repeated_offsets")))
    g = replies.groupBy("run_id").agg(
        F.first("resource_id", ignorenulls=True).alias("resource_id"),
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).cast("long")
        .alias("errors"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("timeouts"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"))
    secs = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return g.join(repeated, "run_id", "left").select(
        "run_id", "resource_id", "requests", "errors", "timeouts",
        F.coalesce(F.col("repeated_offsets"), F.lit(0)).cast("long").alias("repeated_offsets"),
        "started_at", "ended_at", secs.cast("double").alias("duration_seconds"))


def api_records_to_silver(records: DataFrame) -> DataFrame:
    """Type and clean text records from the API with the silver rules.

    NULL measures become 0, rows missing a key are dropped, then the period
    must be a whole number, ``items`` a positive whole number, and costs
    numbers ``>= 0`` below 10^12. Numbers sent as text ("5", "5.0") count.
    """
    # 18 digits after the point, so that rounding can't turn a value into a valid one.
    d38 = "decimal(38,18)"

    def num(c: str):
        return F.when(is_decimal_text(F.col(c)), F.col(c).try_cast(d38))

    filled = records.withColumns({c: F.coalesce(F.col(c), F.lit("0"))
                                  for c in ("ITEMS", "NIC", "ACTUAL_COST")})
    keyed = filled.where(F.col("YEAR_MONTH").isNotNull() & F.col("BNF_CODE").isNotNull()
                         & F.col("BNF_DESCRIPTION").isNotNull())
    ym, items, nic, cost = num("YEAR_MONTH"), num("ITEMS"), num("NIC"), num("ACTUAL_COST")
    def whole(x):
        return x == F.floor(x)

    limit = F.lit(MONEY_LIMIT).cast(d38)
    valid = (whole(ym) & (F.abs(ym) < F.lit(2**63 - 1).cast(d38))
             & whole(items) & (items > 0) & (items < F.lit(2**63 - 1).cast(d38))
             & (F.col("NIC").try_cast("double") >= 0) & (nic < limit)
             & (F.col("ACTUAL_COST").try_cast("double") >= 0) & (cost < limit))
    kept = keyed.where(F.coalesce(valid, F.lit(False)))
    year_month = ym.cast("long")
    return kept.select(
        "run_id", "record_id", year_month.alias("year_month"),
        F.col("REGIONAL_OFFICE_NAME").alias("regional_office_name"),
        F.col("PRACTICE_NAME").alias("practice_name"),
        F.col("PRACTICE_CODE").alias("practice_code"),
        F.col("BNF_CODE").alias("bnf_code"),
        F.col("BNF_DESCRIPTION").alias("bnf_description"),
        items.cast("long").alias("items"), nic.cast(MONEY).alias("nic"),
        cost.cast(MONEY).alias("actual_cost"),
        period_year(year_month).alias("year"), period_month(year_month).alias("month"))


def typed_fields(records: DataFrame) -> DataFrame:
    """API text fields converted to the bronze table's column types.

    A ``NIC`` or ``ACTUAL_COST`` that isn't a number becomes infinite, which no valid cost is:
    the record reaches bronze, and the cleaning counts and rejects it. (NULL would count as a
    cost of 0.) In other columns such a value becomes NULL; the cleaning then drops records
    without a period or with no items. Text fields are kept byte for byte.
    """
    def number(c: str):
        readable = F.when(is_decimal_text(F.col(c)), F.col(c).try_cast("double"))
        if c in ("NIC", "ACTUAL_COST"):
            return F.when(F.col(c).isNotNull(), F.coalesce(readable, F.lit(float("inf"))))
        return readable

    def whole(c: str):
        # 18 digits after the point, so that rounding can't turn a value into a whole one.
        v = F.when(is_decimal_text(F.col(c)), F.col(c).try_cast("decimal(38,18)"))
        return F.when(v == F.floor(v), v.try_cast("long"))

    convert = {T.LongType(): whole, T.DoubleType(): number}
    return records.withColumns(
        {c: convert[BRONZE_TYPES[c]](c) for c in records.columns if BRONZE_TYPES.get(c) in convert})


def write_complete_runs(replies: DataFrame, bronze_root: str, *, typed: bool = False,
                        releases: DataFrame | None = None) -> None:
    """Write the records of complete runs as their releases' bronze folders.

    Only runs whose records cover ids ``1..total`` are written, the latest
    such run per release; each written release folder is replaced whole,
    and the folders of incomplete runs stay as they were. Fields are stored as
    received text with the run and record id in ``<bronze_root>/<resource_id>/``,
    or with ``typed`` converted to the bronze table's types in the release
    layout, where a file is one counted page. ``releases`` (a ``resource_id``
    column) limits the write to those releases.
    """
    cov = api_run_coverage(replies).where("complete").select("run_id", "resource_id")
    if releases is not None:
        cov = cov.join(releases.select("resource_id"), "resource_id", "left_semi")
    latest = cov.groupBy("resource_id").agg(F.max("run_id").alias("run_id"))
    pages = api.counted_pages(replies).join(latest.select("run_id"), "run_id", "left_semi")
    if not typed:
        write_folders(api.page_records(pages), bronze_root, f"{new_work_dir(replies.sparkSession, 'runs')}/records")
        return
    rec = typed_fields(api.page_records(api.numbered_pages(pages), keep=("batch_num", "requested_at")))
    write_layout(rec.select("resource_id", "batch_num", F.col("requested_at").alias("file_written_at"),
                            *API_FIELDS), bronze_root)


def fetch_release(spark: SparkSession, base_url: str, resource_id: str, bronze_root: str,
                  **options: str) -> None:
    """Fetch one release from the paged record API and store it as its bronze directory.

    Every field that the API sends is stored, known ones in the bronze table's
    types. A file is one page. ``options`` are those of ``paged_api_scan``. A
    failed fetch leaves the directory as it was.
    """
    fetched = paged_api_scan(spark, base_url, resource_id, **options)
    pages = fetched.withColumn("batch_num", F.spark_partition_id() + 1)
    write_layout(typed_fields(pages).drop("record_id").withColumns(
        {"resource_id": F.lit(resource_id), "file_written_at": F.current_timestamp()}), bronze_root)
