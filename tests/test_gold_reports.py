from decimal import Decimal as D

import pytest

from compare import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark
from conftest import RUN_AT
from edge_rows import bronze as edge_bronze
from rxlake.operators import cleaning, reports, summaries
from rxlake.operators import reports_sql as rs
from rxlake.operators import summaries_sql as ss

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def golds(spark):
    out = {}
    for sf in SETS:
        b = spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet")
        s = cleaning.bronze_to_silver(b, at=RUN_AT).cache()
        out[sf] = (s, summaries.practice_summary(s, RUN_AT).cache(),
                   summaries.drug_summary(s, RUN_AT).cache(),
                   summaries.regional_trend(s, RUN_AT).cache())
    return out


@pytest.mark.parametrize("sf", SETS)
def test_gold_tables_match_check_sql(golds, sf):
    s, p, g, r = golds[sf]
    assert_matches_sql(p, data_dir(sf), ss.PRACTICE_SUMMARY_SQL)
    assert_matches_sql(g, data_dir(sf), ss.DRUG_SUMMARY_SQL)
    assert_matches_sql(r, data_dir(sf), ss.REGIONAL_TREND_SQL)
    check = summaries.gold_consistency_check(s, p, g, r)
    assert check.where("NOT consistent").count() == 0
    assert_matches_sql(check, data_dir(sf), ss.GOLD_CONSISTENCY_CHECK_SQL)


@pytest.mark.parametrize("sf", SETS)
def test_reports_match_check_sql(golds, sf):
    _, p, g, r = golds[sf]
    Y, M, FY = rs.TEST_YEAR, rs.TEST_MONTH, rs.TEST_FULL_YEAR
    cases = [(reports.month_totals(p, Y, M), rs.MONTH_TOTALS_SQL),
             (reports.top_drugs_month(g, Y, M), rs.TOP_DRUGS_MONTH_SQL),
             (reports.region_costs_month(r, Y, M), rs.REGION_COSTS_MONTH_SQL),
             (reports.top_practices_month(p, Y, M), rs.TOP_PRACTICES_MONTH_SQL),
             (reports.practice_detail_month(p, Y, M), rs.PRACTICE_DETAIL_MONTH_SQL),
             (reports.top_drugs_year(g, FY), rs.TOP_DRUGS_YEAR_SQL),
             (reports.monthly_trend(r, FY), rs.MONTHLY_TREND_SQL),
             (reports.top_practices_year(p, FY), rs.TOP_PRACTICES_YEAR_SQL),
             (reports.regional_comparison(r, FY), rs.REGIONAL_COMPARISON_SQL),
             (reports.region_cost_share(r, Y, M), rs.REGION_COST_SHARE_SQL)]
    for df, sql in cases:
        assert_matches_sql(df, data_dir(sf), sql, ordered=True)


@pytest.fixture(scope="module")
def edge(spark):
    s = cleaning.bronze_to_silver(edge_bronze(spark), at=RUN_AT)
    return (summaries.practice_summary(s), summaries.drug_summary(s),
            summaries.regional_trend(s))


def _rows(df, cols):
    return rows_of_spark(df.select(*cols))


def test_edge_rows_gold(edge):
    p, g, r = edge
    june = "year = 2025 AND month = 6"
    assert_same_rows(_rows(p.where(june), ["practice_code", "practice_name", "total_cost",
                                           "total_items", "total_nic", "avg_cost_per_item"]), [
        ("P1", "Alder", D("2.01"), 2, D("2.3"), D("1.01")),
        ("P2", "Birch", D("12"), 6, D("0"), D("2")),
        ("P3", "Cedar", D("0"), 4, D("8"), D("0")),
        ("P3", "Cedar East", D("20"), 2, D("22"), D("10")),
        (None, None, D("5"), 1, D("5"), D("5"))])
    assert_same_rows(_rows(g.where(june), ["bnf_code", "bnf_description", "total_items",
                                           "total_cost", "total_nic", "num_practices"]), [
        ("RX1", "Drug A", 7, D("13"), D("1.1"), 2), ("RX2", "Drug A", 1, D("1.01"), D("1.2"), 1),
        ("RX3", "Drug B", 7, D("25"), D("35"), 1)])
    assert_same_rows(_rows(r.where(june), ["regional_office_name", "total_items", "total_cost",
                                           "num_practices", "avg_cost_per_practice"]), [
        ("North", 8, D("14.01"), 2, D("7.01")), ("South", 6, D("20"), 1, D("20")),
        (None, 1, D("5"), 0, None)])


def test_edge_rows_reports(edge):
    p, g, r = edge
    assert_same_rows(rows_of_spark(reports.month_totals(p, 2025, 6)), [(15, D("39.01"), 3)])
    assert_same_rows(rows_of_spark(reports.month_totals(p, 2025, 7)), [(None, None, 0)])
    assert_same_rows(rows_of_spark(reports.top_drugs_month(g, 2025, 6)),
                     [("Drug B", D("25"), 7), ("Drug A", D("14.01"), 8)], ordered=True)
    assert_same_rows(rows_of_spark(reports.top_drugs_year(g, 2025)),
                     [("Drug A", D("44.01"), 18), ("Drug B", D("25"), 7)], ordered=True)
    assert_same_rows(rows_of_spark(reports.monthly_trend(r, 2025)),
                     [(5, 10, D("30")), (6, 15, D("39.01"))], ordered=True)
    assert_same_rows(rows_of_spark(reports.regional_comparison(r, 2025)),
                     [("North", D("44.01"), 18, 18.505), ("South", D("20"), 6, 20.0),
                      (None, D("5"), 1, None)], ordered=True)
    assert_same_rows(rows_of_spark(reports.region_cost_share(r, 2025, 6)),
                     [("South", D("20"), 6, D("51.27")), ("North", D("14.01"), 8, D("35.91")),
                      (None, D("5"), 1, D("12.82"))], ordered=True)


def test_top_k_breaks_ties_by_key(spark):
    # Made-up summary rows: eleven drugs with equal cost.
    rows = [(f"D{i:02d}", D("1.000000"), 1, 2025, 6) for i in range(11)]
    g = spark.createDataFrame(rows, "bnf_description string, total_cost decimal(28,6),"
                              " total_items bigint, year int, month int")
    got = [r.bnf_description for r in reports.top_drugs_month(g, 2025, 6).collect()]
    assert got == [f"D{i:02d}" for i in range(10)]


def test_top_k_plans_without_global_sort(golds):
    _, _, g, _ = golds["sf0.01"]
    plan = reports.top_drugs_month(g, 2025, 6)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
