import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, data_dir
from conftest import RUN_AT
from edge_rows import bronze as edge_bronze
from rxlake.functions.names import normalise_columns, normalise_name
from rxlake.functions.values import period_month, period_year
from rxlake.operators import cleaning
from rxlake.operators import cleaning_sql as sql

SETS = ["sf0.01", "odd"]


def _bronze(spark, sf):
    return spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet")


@pytest.mark.parametrize("sf", SETS)
def test_silver_matches_check_sql(spark, sf):
    silver = cleaning.bronze_to_silver(_bronze(spark, sf), at=RUN_AT)
    assert_matches_sql(silver, data_dir(sf), sql.SILVER_SQL)


@pytest.mark.parametrize("sf", SETS)
def test_funnels_and_rejects_match_check_sql(spark, sf):
    b = _bronze(spark, sf)
    assert_matches_sql(cleaning.cleaning_funnel(b), data_dir(sf), sql.CLEANING_FUNNEL_SQL)
    assert_matches_sql(cleaning.cleaning_funnel_by_resource(b), data_dir(sf),
                       sql.CLEANING_FUNNEL_BY_RESOURCE_SQL)
    assert_matches_sql(cleaning.bronze_rejects(b), data_dir(sf), sql.BRONZE_REJECTS_SQL)


@pytest.mark.parametrize("sf", SETS)
def test_funnel_adds_up_and_matches_rejects(spark, sf):
    b = _bronze(spark, sf)
    f = cleaning.cleaning_funnel(b).first()
    assert f.rows_loaded == (f.duplicates_removed + f.null_key_removed + f.invalid_removed
                             + f.rows_ready)
    assert f.rows_loaded == b.where(F.col("resource_id").startswith("EPD_")).count()
    assert f.rows_ready == cleaning.bronze_to_silver(b).count()
    by_reason = {r.reason: r.n for r in cleaning.bronze_rejects(b).groupBy("reason")
                 .agg(F.sum("n_rows").alias("n")).collect()}
    assert by_reason == {"duplicate": f.duplicates_removed, "null_key": f.null_key_removed,
                         "invalid": f.invalid_removed}
    per = cleaning.cleaning_funnel_by_resource(b).collect()
    for r in per:
        assert r.rows_loaded == (r.duplicates_removed + r.null_key_removed + r.invalid_removed
                                 + r.rows_ready)


def test_edge_rows_funnel(spark):
    f = cleaning.cleaning_funnel(edge_bronze(spark)).first()
    assert tuple(f) == (17, 1, 3, 4, 9)


def test_edge_rows_silver_values(spark):
    s = cleaning.bronze_to_silver(edge_bronze(spark), at=RUN_AT)
    rows = {(r.practice_name, r.bnf_code, r.items, r.nic, r.actual_cost) for r in s.collect()}
    # NaN cost becomes 0 and stays; NULL and 0 ingredient cost give two rows.
    assert ("Cedar", "RX3", 4, Decimal("8.000000"), Decimal("0E-6")) in rows
    birch = [r for r in s.collect() if r.practice_name == "Birch"]
    assert len(birch) == 2
    assert s.where("actual_cost < 0 OR nic < 0").count() == 0
    assert {r.source for r in s.collect()} == {"prescribing_api"}
    assert {r.silver_processed_at for r in s.collect()} == {RUN_AT}


def test_column_names_normalise():
    assert normalise_name("Actual Cost") == "actual_cost"
    assert normalise_name("BNF-Code") == "bnf_code"
    assert normalise_name(" A-B ") == "_a_b_"
    assert normalise_name("ITEMS\t") == "items"


def test_colliding_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int")
    with pytest.raises(ValueError, match="A B.*a-b"):
        normalise_columns(df)


def test_period_split(spark):
    df = spark.createDataFrame([("202506",), ("202513",), ("2025-06",), ("2025",), ("abcdef",)],
                               "ym string")
    got = [(r.y, r.m) for r in df.select(period_year("ym").alias("y"),
                                         period_month("ym").alias("m")).collect()]
    assert got == [(2025, 6), (2025, 13), (2025, 0), (2025, None), (None, None)]


def test_text_measures_are_validated(spark):
    # Made-up records whose measures arrive as text.
    rows = [("EPD_202506", 1, dt.datetime(2025, 7, 1), "202506", "D", "X", "5.0", "1", "1"),
            ("EPD_202506", 1, dt.datetime(2025, 7, 1), "202506", "D", "X", "0.5", "1", "1"),
            ("EPD_202506", 1, dt.datetime(2025, 7, 1), "202506", "D", "X", "2", "z", "1"),
            ("EPD_202506", 1, dt.datetime(2025, 7, 1), "202506", "D", "X", "2", "1", "Infinity")]
    df = spark.createDataFrame(rows, "resource_id string, batch_num int, file_written_at timestamp,"
                               " YEAR_MONTH string, BNF_CODE string, BNF_DESCRIPTION string,"
                               " ITEMS string, NIC string, ACTUAL_COST string")
    f = cleaning.cleaning_funnel(df).first()
    assert (f.invalid_removed, f.rows_ready) == (3, 1)
    assert cleaning.bronze_to_silver(df).first().items == 5


def test_extra_columns_pass_through_and_separate_rows(spark):
    df = edge_bronze(spark).limit(2).withColumn("EXTRA", F.monotonically_increasing_id())
    s = cleaning.bronze_to_silver(df)
    assert "extra" in s.columns and s.count() == 2


def test_cleaning_plan_has_one_shuffle(spark):
    s = cleaning.bronze_to_silver(_bronze(spark, "sf0.01"))
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "StringStartsWith(resource_id,EPD_)" in plan


def test_results_do_not_depend_on_partitioning(spark):
    from compare import assert_same_rows, rows_of_spark

    b = _bronze(spark, "odd")
    shuffled = b.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert_same_rows(rows_of_spark(cleaning.bronze_to_silver(shuffled, at=RUN_AT)),
                     rows_of_spark(cleaning.bronze_to_silver(b, at=RUN_AT)))
    assert tuple(cleaning.cleaning_funnel(shuffled).first()) == \
        tuple(cleaning.cleaning_funnel(b).first())


def test_a_task_groups_no_more_records_than_fit_in_memory(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "1g")
        cleaning.distinct_records(spark.range(1)).collect()
        assert int(spark.conf.get(name)) == 32 << 20
        spark.conf.set(name, "1m")
        cleaning.distinct_records(spark.range(1)).collect()
        assert spark.conf.get(name) == "1m"
    finally:
        spark.conf.set(name, before)
