"""Load many releases from the record API's replies into release folders, with every field that they hold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.operators.audits import RELEASE_ID
from rxlake.session import new_work_dir
from rxlake.sources import api
from rxlake.sources.bronze import write_folders
from rxlake.sources.tables import materialize

log = logging.getLogger(__name__)

FIELDS = "record_id long, fields map<string,string>"


def load_releases(replies: DataFrame, root: str, first: int, last: int) -> tuple[list[str], list[str]]:
    """Store the monthly releases from period ``first`` to ``last`` in ``<root>/EPD_YYYYMM/``.

    A run is complete if the records of its pages cover the ids from 1 to the total that the
    API gave. Of each release, the complete run that began last is stored (the highest run_id
    of equal ones). Its folder is replaced as a whole; a release without a complete run keeps
    the folder that it has. Records are stored as their id and a map of all fields with a
    value, since releases differ in their fields and an API may add some at any time. Returns
    the releases stored and those that weren't.
    """
    spark = replies.sparkSession
    work = new_work_dir(spark, "release-load")
    period = F.substring("resource_id", 5, 6).try_cast("int")
    wanted = replies.where(F.col("resource_id").rlike(RELEASE_ID) & period.between(first, last))
    pages = materialize(api.counted_pages(api.with_pages(wanted, api.decode_open_page)), f"{work}/pages")
    records = pages.select("run_id", "resource_id", F.explode("page.records").alias("record")).select(
        "run_id", "resource_id", "record.record_id", F.map_from_entries("record.fields").alias("fields"))

    complete = (records.join(api.advertised_totals(wanted), "run_id").where("record_id between 1 and advertised_total")
                .groupBy("run_id", "advertised_total").agg(F.count_distinct("record_id").alias("n")).where("n = advertised_total"))
    latest = (wanted.groupBy("resource_id", "run_id").agg(F.min("requested_at").alias("began"))
              .join(complete, "run_id", "left_semi").groupBy("resource_id")
              .agg(F.max(F.struct("began", "run_id")).alias("latest")).select("resource_id", "latest.run_id"))
    stored = write_folders(records.join(latest, ["resource_id", "run_id"], "left_semi").drop("run_id"), root, f"{work}/records")
    asked = [row[0] for row in wanted.select("resource_id").distinct().orderBy("resource_id").collect()]
    left_out = [release for release in asked if release not in stored]
    if left_out:
        log.warning("releases without a complete run, not stored: %s", ", ".join(left_out))
    return stored, left_out


def stored_fields(spark: SparkSession, root: str, releases: list[str]) -> DataFrame:
    """One row for each record and field of the given stored releases: resource_id, record_id, field and value."""
    rows = spark.read.schema(FIELDS).parquet(*[f"{root}/{release}" for release in releases]) if releases else (
        spark.createDataFrame([], FIELDS))
    release = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1) if releases else F.lit("")
    return rows.select(release.alias("resource_id"), "record_id", F.explode("fields").alias("field", "value"))
