"""Remove leftover files of earlier fetches and correct what they had fed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.joins import join_keys
from rxlake.functions.values import split_period
from rxlake.operators import cleaning
from rxlake.operators.audits import stale_bronze_batches
from rxlake.plans.refresh import Layout, silver_schema
from rxlake.schema import MONEY_SUM, PERIOD
from rxlake.sources import tables
from rxlake.sources.bronze import scan_layout, write_layout
from rxlake.streaming.bronze import PeriodRebuild, period_filter, silver_and_gold_outputs

FILE = ["resource_id", "batch_num"]


def _totals(silver: DataFrame, touched: list[tuple], suffix: str) -> DataFrame:
    return silver.where(period_filter(touched)).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum("items").alias(f"items_{suffix}"),
        F.sum("actual_cost").cast(MONEY_SUM).alias(f"cost_{suffix}"))


def remove_stale_files(spark: SparkSession, layout: Layout, database: str | None = None,
                       at: _dt.datetime | None = None) -> DataFrame:
    """Take files left over from earlier fetches out of bronze, then rebuild the periods that they had fed.

    Silver and gold must be up to date with bronze. Each release with stale files is replaced
    by its other files. A record that another file holds as well stays, since the periods are
    rebuilt from all their remaining records; a period without any is dropped. Afterwards all
    tables equal those of a full refresh. Returns rows, items and cost of each such period
    before and after.
    """
    bronze = scan_layout(spark, layout.bronze)
    work = f"{layout.root}/cleanup-{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}"
    stale = tables.materialize(stale_bronze_batches(bronze).select(*FILE), f"{work}/stale")
    leaving = cleaning.classified_records(join_keys(bronze, stale, FILE, "left_semi")).where(F.col("_fate") == "ready")
    # Both lists are bounded by the calendar.
    touched = [tuple(row) for row in split_period(leaving).select(*PERIOD).distinct().collect()]
    releases = [row[0] for row in stale.select("resource_id").distinct().collect()]

    schema = silver_schema(bronze)
    before = tables.materialize(_totals(tables.read_periods(spark, layout.silver, schema), touched, "before"), f"{work}/before")
    if releases:
        staying = join_keys(bronze.where(F.col("resource_id").isin(releases)), stale, FILE, "left_anti")
        write_layout(tables.materialize(staying, f"{work}/staying"), layout.bronze)
        spark.catalog.refreshByPath(layout.bronze)
    if touched:
        records = split_period(cleaning.normalised_records(scan_layout(spark, layout.bronze))).where(period_filter(touched))
        PeriodRebuild(layout, silver_and_gold_outputs(at), database, at=at).publish(records.drop(*PERIOD), touched)
    after = _totals(tables.read_periods(spark, layout.silver, schema), touched, "after")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast(before.schema[c.replace("after", "before")].dataType).alias(c)
    return join_keys(before, after, list(PERIOD), "left").select(
        *PERIOD, "rows_before", zero("rows_after"), "items_before", zero("items_after"), "cost_before", zero("cost_after"))
