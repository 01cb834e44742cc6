import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark
from conftest import RUN_AT
from rxlake.operators import reports
from rxlake.plans.refresh import Layout, full_refresh
from rxlake.schema import BRONZE_RECORD_COLUMNS
from rxlake.sources import bronze as bz
from rxlake.sources import tables
from rxlake.streaming import streams_sql as q

ODD = "odd"


def _lay_out(spark, root):
    b = spark.read.parquet(f"{data_dir(ODD)}/epd_bronze.parquet")
    old = b.where("resource_id < 'EPD_202304'").drop("ADQUSAGE")
    bz.write_layout(old, root)
    bz.write_layout(b.where("NOT resource_id < 'EPD_202304'"), root)
    return b


def test_layout_round_trip_and_registration(spark, scratch):
    root = f"{scratch}/bronze"
    b = _lay_out(spark, root)
    scanned = bz.scan_layout(spark, root)
    epd = b.where(F.col("resource_id").startswith("EPD_"))
    assert scanned.count() == epd.count()
    assert scanned.where("resource_id < 'EPD_202304' AND ADQUSAGE IS NOT NULL").count() == 0
    view = bz.register_bronze(spark, root)
    cols = {r.column_name: r.data_type for r in bz.registered_columns(spark, view).collect()}
    assert set(cols) == set(BRONZE_RECORD_COLUMNS)
    assert cols["ADQUSAGE"] == "double" and cols["YEAR_MONTH"] == "bigint"
    assert spark.table(view).count() == epd.count()


def test_full_refresh_is_stable_and_consistent(spark, scratch):
    b = spark.read.parquet(f"{data_dir(ODD)}/epd_bronze.parquet")
    layout = Layout(scratch)
    first = full_refresh(spark, b, layout, at=RUN_AT).collect()
    silver1 = rows_of_spark(spark.table("silver"))
    second = full_refresh(spark, b, layout, at=RUN_AT).collect()
    assert first == second
    assert_same_rows(rows_of_spark(spark.table("silver")), silver1)
    assert_matches_sql(spark.createDataFrame(first), data_dir(ODD),
                       "SELECT * FROM (" + __import__(
                           "rxlake.operators.cleaning_sql", fromlist=["x"]).CLEANING_FUNNEL_SQL
                       + ")")
    # Reports over the stored gold table read only the period's partitions.
    df = reports.top_drugs_month(spark.table("drug_summary"), 2025, 6)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_csv_export_round_trip(spark, scratch):
    # Made-up descriptions with commas, quotes, non-ASCII text and trailing spaces.
    rows = [("a, b", 1, "1.500000"), ('say "hi"', 2, "2.000000"), ("µg dose  ", 3, "0.000001"),
            ("", 4, "3.000000"), (None, 5, "4.000000")]
    df = spark.createDataFrame(rows, "bnf_description string, total_items bigint, c string") \
        .select("bnf_description", F.col("c").cast("decimal(38,6)").alias("total_cost"),
                "total_items")
    back = tables.write_csv_result(df, f"{scratch}/csv")
    assert back.schema == df.schema
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))


def test_dropped_period_disappears(spark, scratch):
    df = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2)], "v int, year int, month int")
    tables.write_periods(df, f"{scratch}/t")
    name = tables.register_partitioned(spark, "period_test", f"{scratch}/t", df.schema)
    tables.drop_periods(spark, name, [(2024, 2)])
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, 2024, 1)]
    assert dt is not None


def test_registered_columns_survive_a_release_without_them(spark, scratch):
    b = spark.read.parquet(f"{data_dir(ODD)}/epd_bronze.parquet")
    with_col = f"{scratch}/a"
    bz.write_layout(b.where("resource_id = 'EPD_202401'"), with_col)
    bz.register_bronze(spark, with_col, name="kept_bronze")
    without = f"{scratch}/b"
    bz.write_layout(b.where("resource_id = 'EPD_202101'").drop("ADQUSAGE"), without)
    view = bz.register_bronze(spark, without, name="kept_bronze")
    cols = [r.column_name for r in bz.registered_columns(spark, view).collect()]
    assert "ADQUSAGE" in cols
    assert spark.table(view).where("ADQUSAGE IS NOT NULL").count() == 0
    assert spark.table(view).count() == b.where("resource_id = 'EPD_202101'").count()


def test_sql_to_files_round_trip(spark, scratch):
    df = spark.createDataFrame([(2024, 1, "a,b"), (2025, 6, 'q"x'), (2025, 6, None)],
                               "year int, month int, name string")
    df.createOrReplaceTempView("sql_files_test")
    out = tables.sql_to_files(spark, "SELECT name, month FROM sql_files_test WHERE year = :y",
                              {"y": 2025}, f"{scratch}/q")
    assert sorted(rows_of_spark(out), key=str) == sorted([('q"x', 6), (None, 6)], key=str)
