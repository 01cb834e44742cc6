import random

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, data_dir
from conftest import RUN_AT
from rxlake.operators import analytics, cleaning, summaries
from rxlake.operators import analytics_sql as a
from rxlake.operators import audits_sql as q

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def inputs(spark):
    out = {}
    for sf in SETS:
        b = spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet")
        s = cleaning.bronze_to_silver(b, at=RUN_AT).cache()
        res = spark.read.parquet(f"{data_dir(sf)}/epd_resources.parquet")
        out[sf] = (b, s, summaries.practice_summary(s, RUN_AT), summaries.drug_summary(s, RUN_AT),
                   summaries.regional_trend(s, RUN_AT), res)
    return out


SILVER_CASES = [
    ("practice_name_variants", a.PRACTICE_NAME_VARIANTS_SQL),
    ("drug_description_collisions", a.DRUG_DESCRIPTION_COLLISIONS_SQL),
    ("practice_region_changes", a.PRACTICE_REGION_CHANGES_SQL),
    ("practice_missing_months", a.PRACTICE_MISSING_MONTHS_SQL),
    ("drug_first_last_seen", a.DRUG_FIRST_LAST_SEEN_SQL),
    ("unusual_cost_per_item_lines", a.UNUSUAL_COST_PER_ITEM_LINES_SQL),
    ("cost_per_item_outlier_practices", a.COST_PER_ITEM_OUTLIER_PRACTICES_SQL),
    ("nic_discount_by_drug_year", a.NIC_DISCOUNT_BY_DRUG_YEAR_SQL),
    ("bnf_chapter_monthly_cost", a.BNF_CHAPTER_MONTHLY_COST_SQL),
    ("practice_drug_concentration", a.PRACTICE_DRUG_CONCENTRATION_SQL),
    ("drug_practice_reach", a.DRUG_PRACTICE_REACH_SQL),
    ("practice_share_of_region", a.PRACTICE_SHARE_OF_REGION_SQL),
    ("quarterly_region_rollup", a.QUARTERLY_REGION_ROLLUP_SQL),
    ("top_drugs_per_region_month", a.TOP_DRUGS_PER_REGION_MONTH_SQL),
]


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("name,sql", SILVER_CASES)
def test_silver_analyses_match_check_sql(inputs, sf, name, sql):
    _, s, _, _, _, _ = inputs[sf]
    assert_matches_sql(getattr(analytics, name)(s), data_dir(sf), sql)


@pytest.mark.parametrize("sf", SETS)
def test_gold_analyses_match_check_sql(inputs, sf):
    _, s, p, g, r, _ = inputs[sf]
    d = data_dir(sf)
    assert_matches_sql(analytics.drug_cost_pareto(s, a.TEST_FULL_YEAR), d, a.DRUG_COST_PARETO_SQL)
    assert_matches_sql(analytics.top_growing_drugs_year(g, a.TEST_FULL_YEAR), d,
                       a.TOP_GROWING_DRUGS_YEAR_SQL, ordered=True)
    assert_matches_sql(analytics.drug_cost_rank_within_month(g), d, a.DRUG_COST_RANK_WITHIN_MONTH_SQL)
    assert_matches_sql(analytics.practice_cost_month_over_month(p), d,
                       a.PRACTICE_COST_MONTH_OVER_MONTH_SQL)
    assert_matches_sql(analytics.region_cumulative_cost(r), d, a.REGION_CUMULATIVE_COST_SQL)
    assert_matches_sql(analytics.region_rolling_cost(r), d, a.REGION_ROLLING_COST_SQL)
    assert_matches_sql(analytics.drug_cost_per_item_yoy(g), d, a.DRUG_COST_PER_ITEM_YOY_SQL)


@pytest.mark.parametrize("sf", SETS)
def test_approximations_within_bounds(inputs, sf):
    _, s, _, g, _, _ = inputs[sf]
    approx = analytics.approx_practices_per_drug(s)
    keys = ["bnf_code", "bnf_description", "year", "month"]
    j = approx.join(g.select(*keys, "num_practices"), keys)
    assert j.count() == g.count() == approx.count()
    bad = j.where(F.abs(F.col("approx_num_practices") - F.col("num_practices"))
                  > 0.1 * F.col("num_practices"))
    assert bad.count() == 0
    # Quantiles: a value of the group whose rank is near the target rank.
    q = analytics.approx_cost_per_item_quantiles(s).collect()
    cpi = s.select("bnf_code", "year", (F.col("actual_cost").cast("double")
                                         / F.col("items")).alias("v"))
    groups = {}
    for r in cpi.collect():
        groups.setdefault((r.bnf_code, r.year), []).append(r.v)
    import math
    for r in q:
        vals = sorted(groups[(r.bnf_code, r.year)])
        assert r.n_rows == len(vals)
        for qq, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qq * len(vals))
            tol = math.ceil(0.01 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_missing_months_brute_force(spark):
    # Made-up activity months of two practices.
    rows = [("A", 2023, 11), ("A", 2024, 2), ("A", 2024, 3), ("B", 2024, 5), ("B", 2024, 6),
            ("A", 2024, 13)]
    df = spark.createDataFrame(rows, "practice_code string, year int, month int")
    got = [tuple(r) for r in analytics.practice_missing_months(df).collect()]
    assert sorted(got) == [("A", 2023, 12), ("A", 2024, 1)]


def test_top_per_group_limits_before_the_shuffle(inputs):
    _, s, _, _, _, _ = inputs["sf0.01"]
    plan = analytics.top_drugs_per_region_month(s)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
