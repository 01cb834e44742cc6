"""The monthly scheduled run: choose releases, ingest them, refresh everything.

1. Compare the release catalogue with bronze and choose releases that are
   missing or changed since their files were written.
2. For each chosen release, take the latest complete ingest run from the
   reply log and write its records as the release's bronze directory
   (replacing it whole); a release without a complete run keeps its old
   directory.
3. Rebuild silver and gold from all release directories and publish bronze,
   silver and gold in the catalog.

The run plan is small (one row per chosen release), so it is computed once
and kept before bronze changes under it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.operators import audits, ingest
from rxlake.plans.refresh import Layout, refresh_releases
from rxlake.schema import SOURCE_LABEL
from rxlake.session import new_work_dir
from rxlake.sources import api
from rxlake.sources.bronze import scan_layout
from rxlake.sources.tables import materialize


def run_plan(resources: DataFrame, bronze: DataFrame, replies: DataFrame) -> DataFrame:
    """Chosen releases with the latest ingest run of each and its coverage."""
    chosen = audits.resources_to_fetch(resources, bronze)
    cov = ingest.api_run_coverage(replies)
    latest = cov.groupBy("resource_id").agg(F.max("run_id").alias("run_id"))
    runs = cov.join(latest, ["resource_id", "run_id"], "left_semi")
    complete = cov.where("complete").groupBy("resource_id").agg(
        F.max("run_id").alias("ingest_run_id"))
    return (chosen.join(runs.select("resource_id", "run_id", "advertised_total", "received",
                                    "complete"), "resource_id", "left")
            .join(complete, "resource_id", "left")
            .select("resource_id", "year_month", "reason", "changed_at", "latest_written_at",
                    F.col("run_id").alias("latest_run_id"), "advertised_total", "received",
                    F.coalesce("complete", F.lit(False)).alias("latest_run_complete"),
                    "ingest_run_id",
                    F.col("ingest_run_id").isNotNull().alias("ingested")))


def monthly_scheduled_run(spark: SparkSession, resources: DataFrame, replies: DataFrame,
                          layout: Layout, database: str | None = None,
                          source: str = SOURCE_LABEL, at: _dt.datetime | None = None) -> DataFrame:
    """Run the monthly cycle; return the plan with what was ingested."""
    bronze = scan_layout(spark, layout.bronze)
    # Several steps read the log's pages; decode them once.
    replies = materialize(api.with_pages(replies), f"{new_work_dir(spark, 'replies')}/decoded")
    planned = run_plan(resources, bronze, replies)
    plan = spark.createDataFrame(planned.collect(), planned.schema)
    ingest.write_complete_runs(replies, layout.bronze, typed=True,
                               releases=plan.where("ingested").select("resource_id"))
    refresh_releases(spark, layout, database, source, at)
    return plan
