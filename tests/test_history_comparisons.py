"""Revisions, the practice dimension, price savings and cost drivers: check SQL and hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark
from rxlake.operators import cleaning, comparisons, history
from rxlake.operators import comparisons_sql as cs
from rxlake.operators import history_sql as hs
from rxlake.schema import BRONZE_RECORD_COLUMNS, BRONZE_TYPES

# All names, codes and amounts are made up for the tests.
AT = dt.datetime(2025, 7, 2)


def bronze(spark, rows):
    """Rows of (release, period, practice code, name, region, postcode, drug code, items, quantity, cost)."""
    names = ["YEAR_MONTH", "PRACTICE_CODE", "PRACTICE_NAME", "REGIONAL_OFFICE_NAME", "POSTCODE", "BNF_CODE", "ITEMS",
             "TOTAL_QUANTITY", "ACTUAL_COST"]
    schema = "resource_id string, " + ", ".join(f"{n} {BRONZE_TYPES[n].simpleString()}" for n in names)
    df = spark.createDataFrame(rows, schema).withColumns({"batch_num": F.lit(1), "file_written_at": F.lit(AT),
                                                          "BNF_DESCRIPTION": F.lit("drug"), "NIC": F.lit(1.0)})
    assert set(names) < set(BRONZE_RECORD_COLUMNS)
    return df


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_match_check_sql(spark, sf):
    table = spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet")
    silver = cleaning.bronze_to_silver(table).cache()
    assert_matches_sql(history.published_figure_revisions(table), data_dir(sf), hs.PUBLISHED_FIGURE_REVISIONS_SQL)
    assert_matches_sql(history.practice_dimension(silver), data_dir(sf), hs.PRACTICE_DIMENSION_SQL)
    assert_matches_sql(comparisons.practice_price_savings(silver), data_dir(sf), cs.PRACTICE_PRICE_SAVINGS_SQL)
    assert_matches_sql(comparisons.regional_cost_change_drivers(silver), data_dir(sf), cs.REGIONAL_COST_CHANGE_DRIVERS_SQL)
    silver.unpersist()


def test_a_record_counts_from_its_first_release(spark):
    p = lambda release, period, code, items, cost: (release, period, code, "A", "N", "X1", "D1", items, 1.0, cost)
    table = bronze(spark, [
        p("EPD_202502", 202501, "P2", 3, 4.0), p("EPD_202501", 202501, "P1", 1, 2.0), p("EPD_202502", 202501, "P1", 1, 2.0),
        p("EPD_202503", 202501, "P2", 3, 4.0), p("EPD_202503", 202503, "P1", 5, 1.0), p("EPD_202504", 202501, "P3", 0, 9.0),
        p("EPD_202504", 202501, "P4", 1, 0.5), p("EPD_SNOMED_202401", 202501, "P5", 7, 7.0), p("TMP_202401", 202501, "P6", 7, 7.0)])
    assert_same_rows(rows_of_spark(history.published_figure_revisions(table)), [
        (202501, 2025, 1, 1, 1, 1, Decimal(2)), (202502, 2025, 1, 2, 1, 4, Decimal(6)),
        (202504, 2025, 1, 3, 1, 5, Decimal("6.5")), (202503, 2025, 3, 1, 1, 5, Decimal(1))])


def test_versions_of_practices(spark):
    def rows(period, name, region, postcode, n=1, code="P1"):
        return [("EPD_202501", period, code, name, region, postcode, f"D{period}{name}{i}", 1, 1.0, 1.0) for i in range(n)]

    table = bronze(spark, [
        *rows(202411, " alder", "N", "X1", 2), *rows(202411, "Birch", "N", None, 2),  # a tie: the greater name
        *rows(202412, "BIRCH ", None, None), *rows(202503, None, None, "X1"),  # carried over a gap
        *rows(202504, "Birch", "S", "X1"), *rows(202501, "Cedar", "N", "X1", 1, "P2"), *rows(202512, "Cedar", "N", None, 1, "P2"),
        *rows(202501, "Dogwood", "N", "X1", 1, None), *rows(202513, "Elm", "N", "X1", 1, "P2"),
        *rows(202412, None, None, None, 1, "P3"), *rows(202501, "Fir", None, None, 1, "P3")])
    assert_same_rows(rows_of_spark(history.practice_dimension(cleaning.bronze_to_silver(table))), [
        ("P1", 1, "BIRCH", "N", "X1", 202411, 202503), ("P1", 2, "BIRCH", "S", "X1", 202504, None),
        ("P2", 1, "CEDAR", "N", "X1", 202501, None),
        ("P3", 1, None, None, None, 202412, 202412), ("P3", 2, "FIR", None, None, 202501, None)])


def test_savings_at_the_price_of_the_cheapest_tenth(spark):
    row = lambda code, drug, quantity, cost, period=202501: ("EPD_202501", period, code, "A", "N", "X1", drug, 1, quantity, cost)
    table = bronze(spark, [
        *[row(f"P{i:02}", "D1", 2.0, 2.0 * i) for i in range(1, 12)],  # prices 1 to 11: the second counts
        row("P01", "D2", 4.0, 8.0), row("P02", "D2", 1.0, 2.0), row("P03", "D3", 0.0, 5.0), row("P03", "D3", float("inf"), 5.0),
        row("P04", "D4", None, 5.0), row(None, "D1", 1.0, 0.1)])
    found = {r["practice_code"]: (r["n_drugs"], float(r["total_cost"]), r["possible_saving"])
             for r in comparisons.practice_price_savings(cleaning.bronze_to_silver(table)).collect()}
    expected = {f"P{i:02}": (1, 2.0 * i, 2.0 * max(0, i - 2)) for i in range(1, 12)}
    assert found == expected | {"P01": (2, 10.0, 0.0), "P02": (2, 6.0, 0.0)}


def test_effects_add_up_to_the_change(spark):
    row = lambda period, region, drug, items, cost: ("EPD_202501", period, "P1", "A", region, "X1", drug, items, 1.0, cost)
    table = bronze(spark, [
        row(202401, "N", "D1", 10, 20.0), row(202501, "N", "D1", 12, 30.0), row(202401, "N", "D2", 1, 7.0),
        row(202501, "N", "D3", 1, 4.0), row(202401, None, "D1", 1, 1.0), row(202501, None, "D2", 1, 2.0),
        row(202502, "N", "D1", 1, 1.0), row(202501, "S", "D1", 1, 1.0)])
    found = comparisons.regional_cost_change_drivers(cleaning.bronze_to_silver(table))
    assert_same_rows(rows_of_spark(found), [
        ("N", 2025, 1, Decimal(34), Decimal(27), 4.0, 6.0, Decimal(4), Decimal(-7)),
        (None, 2025, 1, Decimal(2), Decimal(1), 0.0, 0.0, Decimal(2), Decimal(-1))])
