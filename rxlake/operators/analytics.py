"""Analyses over silver rows and the gold summaries.

Windows here always run on data that is already aggregated to one row per
key and period, so a window partition holds at most one row per month (or
per drug or practice of one period), never the raw rows of a hot key.
Aggregations over silver rows group by keys that include the drug or the
practice, and partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.joins import join_keys
from rxlake.functions.quantiles import exact_median
from rxlake.functions.values import month_index
from rxlake.schema import MONEY_SUM


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def _calendar(df: DataFrame) -> DataFrame:
    return df.where(F.col("month").between(1, 12))


# Name and code quality ---------------------------------------------------------

def practice_name_variants(silver: DataFrame) -> DataFrame:
    """Practice codes reported under more than one exact name."""
    by_name = silver.where(F.col("practice_code").isNotNull()).groupBy(
        "practice_code", "practice_name").agg(
        F.min("year_month").alias("first_year_month"),
        F.max("year_month").alias("last_year_month"),
        F.count(F.lit(1)).cast("long").alias("n_rows"))
    names = F.count(F.lit(1)).over(Window.partitionBy("practice_code"))
    return by_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def drug_description_collisions(silver: DataFrame) -> DataFrame:
    """Drug descriptions used by several drug codes, with rows and cost per code."""
    pairs = silver.groupBy("bnf_description", "bnf_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"))
    codes = F.count("bnf_code").over(Window.partitionBy("bnf_description"))
    return pairs.withColumn("_codes", codes).where(F.col("_codes") >= 2).drop("_codes")


def practice_region_changes(silver: DataFrame) -> DataFrame:
    """Practice codes seen under more than one region."""
    pairs = silver.where(F.col("practice_code").isNotNull()
                         & F.col("regional_office_name").isNotNull()).groupBy(
        "practice_code", "regional_office_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("year_month").alias("first_year_month"),
        F.max("year_month").alias("last_year_month"))
    regions = F.count(F.lit(1)).over(Window.partitionBy("practice_code"))
    return pairs.withColumn("_r", regions).where(F.col("_r") >= 2).drop("_r")


def practice_missing_months(silver: DataFrame) -> DataFrame:
    """Calendar months missing between a practice's first and last active month.

    The candidate months of each practice are generated from its own span
    (bounded by the calendar), then active months are removed with an
    anti-join.
    """
    active = _calendar(silver.where(F.col("practice_code").isNotNull())).select(
        "practice_code", month_index("year", "month").alias("_m")).distinct()
    span = active.groupBy("practice_code").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    gaps = span.where(F.col("_hi") - F.col("_lo") > 1).select(
        "practice_code", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("_m"))
    missing = gaps.join(active, ["practice_code", "_m"], "left_anti")
    return missing.select("practice_code", (F.floor(F.col("_m") / 12)).cast("int").alias("year"),
                          (F.col("_m") % 12 + 1).cast("int").alias("month"))


def drug_first_last_seen(silver: DataFrame) -> DataFrame:
    """First and last period of each drug code, its active months and items."""
    return silver.groupBy("bnf_code").agg(
        F.min("year_month").alias("first_year_month"),
        F.max("year_month").alias("last_year_month"),
        F.count_distinct("year_month").cast("long").alias("n_months"),
        F.sum("items").cast("long").alias("total_items"))


# Prices and outliers ----------------------------------------------------------

def unusual_cost_per_item_lines(silver: DataFrame, factor: float = 10.0,
                                min_rows: int = 5) -> DataFrame:
    """Lines costing over ``factor`` times their drug's median cost per item that month.

    The median is exact over all lines of the drug and period (repeated
    lines each count), for periods with at least ``min_rows`` lines.
    """
    keys = ["bnf_code", "year", "month"]
    lines = silver.select("practice_code", *keys, "items", "actual_cost",
                          _ratio(F.col("actual_cost"), F.col("items")).alias("cost_per_item"))
    med = exact_median(lines, keys, "cost_per_item").where(F.col("n") >= min_rows)
    j = join_keys(lines, med.select(*keys, F.col("median").alias("median_cost_per_item")), keys)
    return j.where((F.col("median_cost_per_item") > 0)
                   & (F.col("cost_per_item") > F.lit(factor) * F.col("median_cost_per_item"))) \
        .select("practice_code", *keys, "items", "actual_cost", "cost_per_item",
                "median_cost_per_item")


def cost_per_item_outlier_practices(silver: DataFrame, factor: float = 3.0) -> DataFrame:
    """Practice-months whose cost per item exceeds ``factor`` x the month's median practice."""
    per = silver.where(F.col("practice_code").isNotNull()).groupBy(
        "practice_code", "year", "month").agg(
        F.sum("actual_cost").alias("_cost"), F.sum("items").alias("_items"))
    per = per.select("practice_code", "year", "month",
                     _ratio(F.col("_cost"), F.col("_items")).alias("cost_per_item"))
    med = exact_median(per, ["year", "month"], "cost_per_item")
    j = join_keys(per, med.select("year", "month", F.col("median").alias("median_cost_per_item")),
                  ["year", "month"])
    return j.where(F.col("cost_per_item") > F.lit(factor) * F.col("median_cost_per_item")).select(
        "practice_code", "year", "month", "cost_per_item", "median_cost_per_item",
        (F.col("cost_per_item") / F.col("median_cost_per_item")).alias("ratio"))


def nic_discount_by_drug_year(silver: DataFrame) -> DataFrame:
    """Gap between ingredient cost and actual cost per drug code and year, in percent."""
    g = silver.groupBy("bnf_code", "year").agg(
        F.sum("nic").cast(MONEY_SUM).alias("total_nic"),
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"))
    return g.withColumn("discount_pct",
                        _ratio((F.col("total_nic") - F.col("total_cost")) * 100, F.col("total_nic")))


def approx_practices_per_drug(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct practices per drug and month (HyperLogLog).

    A fixed-size sketch per group replaces the exact count's extra shuffle on
    (group, practice). It has up to 2^``precision`` cells; small counts are exact.
    """
    return silver.groupBy("bnf_code", "bnf_description", "year", "month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("practice_code", precision)), F.lit(0))
        .cast("double").alias("approx_num_practices"))


def approx_cost_per_item_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per item per drug and year."""
    cpi = _ratio(F.col("actual_cost"), F.col("items"))
    return silver.groupBy("bnf_code", "year").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.percentile_approx(cpi, [0.5, 0.9], accuracy).alias("_q"),
    ).select("bnf_code", "year", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Mix and concentration ---------------------------------------------------------

def bnf_chapter_monthly_cost(silver: DataFrame) -> DataFrame:
    """Items, cost and distinct codes per drug chapter (first two code characters) and month."""
    return silver.withColumn("chapter", F.substring("bnf_code", 1, 2)).groupBy(
        "chapter", "year", "month").agg(
        F.sum("items").cast("long").alias("total_items"),
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.count_distinct("bnf_code").cast("long").alias("n_codes"))


def practice_drug_concentration(silver: DataFrame) -> DataFrame:
    """Herfindahl index of each practice-month's cost shares across drug codes."""
    per_drug = silver.where(F.col("practice_code").isNotNull()).groupBy(
        "practice_code", "year", "month", "bnf_code").agg(F.sum("actual_cost").alias("_c"))
    c = F.col("_c").cast("double")
    g = per_drug.groupBy("practice_code", "year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("n_drugs"),
        F.sum("_c").cast(MONEY_SUM).alias("total_cost"),
        F.sum(c * c).alias("_sq"),
        F.max("_c").alias("_top"))
    # The sum of squared shares equals the sum of squared costs over the
    # squared total, so no per-drug list is gathered.
    t = F.col("total_cost").cast("double")
    return g.where(F.col("total_cost") > 0).select(
        "practice_code", "year", "month", "n_drugs", "total_cost",
        (F.col("_sq") / (t * t)).alias("hhi"),
        (F.col("_top").cast("double") / t).alias("top_drug_share"))


def drug_practice_reach(silver: DataFrame) -> DataFrame:
    """Share of a month's prescribing practices that prescribed each drug code."""
    per_drug = silver.groupBy("bnf_code", "year", "month").agg(
        F.count_distinct("practice_code").cast("long").alias("num_practices"))
    active = silver.groupBy("year", "month").agg(
        F.count_distinct("practice_code").cast("long").alias("active_practices"))
    j = join_keys(per_drug, active, ["year", "month"], "left")
    return j.select("bnf_code", "year", "month", "num_practices", "active_practices",
                    _ratio(F.col("num_practices") * 100, F.col("active_practices"))
                    .alias("reach_pct"))


def practice_share_of_region(silver: DataFrame) -> DataFrame:
    """Each practice's share of its region's monthly cost.

    Region totals are a second aggregation of the practice totals (one row
    per region and month) joined back, so no task holds all practices of a
    region.
    """
    per = silver.where(F.col("practice_code").isNotNull()
                       & F.col("regional_office_name").isNotNull()).groupBy(
        "regional_office_name", "practice_code", "year", "month").agg(
        F.sum("actual_cost").cast(MONEY_SUM).alias("practice_cost"))
    keys = ["regional_office_name", "year", "month"]
    region = per.groupBy(*keys).agg(F.sum("practice_cost").cast(MONEY_SUM).alias("region_cost"))
    return join_keys(per, region, keys).select(
        "regional_office_name", "practice_code", "year", "month", "practice_cost", "region_cost",
        _ratio(F.col("practice_cost") * 100, F.col("region_cost")).alias("share_pct"))


def quarterly_region_rollup(silver: DataFrame) -> DataFrame:
    """Items and cost per region and quarter, region-year subtotals and yearly totals.

    One rollup aggregation produces all three levels; ``grouping_id`` tells
    a NULL region group from a subtotal row.
    """
    q = _calendar(silver).withColumn("quarter", ((F.col("month") - 1) / 3).cast("int") + 1)
    g = q.rollup("year", "regional_office_name", "quarter").agg(
        F.sum("items").cast("long").alias("total_items"),
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("region_quarter"))
             .when(F.col("_gid") == 1, F.lit("region_year"))
             .when(F.col("_gid") == 3, F.lit("year")))
    return g.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "level", "regional_office_name", "year", "quarter", "total_items", "total_cost")


# Rankings ----------------------------------------------------------------------

def top_drugs_per_region_month(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k costliest drug descriptions in each region and month.

    The rank filter lets Spark keep only the top rows of each group before
    the window's shuffle.
    """
    g = silver.groupBy("regional_office_name", "year", "month", "bnf_description").agg(
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("items").cast("long").alias("total_items"))
    w = Window.partitionBy("regional_office_name", "year", "month").orderBy(
        F.col("total_cost").desc(), F.col("bnf_description").asc())
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "regional_office_name", "year", "month", "rank", "bnf_description", "total_cost",
        "total_items")


def drug_cost_pareto(silver: DataFrame, year: int, threshold: float = 0.8) -> DataFrame:
    """The fewest drug codes making up ``threshold`` of a year's cost.

    The running share is a window over one row per drug code of the year,
    bounded by the drug vocabulary rather than by the data.
    """
    per = silver.where(F.col("year") == year).groupBy("bnf_code").agg(
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"))
    order = Window.orderBy(F.col("total_cost").desc(), F.col("bnf_code").asc())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    ranked = per.select(
        "bnf_code", "total_cost",
        F.row_number().over(order).cast("int").alias("cost_rank"),
        _ratio(F.sum("total_cost").over(running), F.sum("total_cost").over(Window.partitionBy()))
        .alias("cumulative_share"))
    cut = F.min(F.when(F.col("cumulative_share") >= threshold, F.col("cost_rank"))).over(
        Window.partitionBy())
    return ranked.withColumn("_cut", cut).where(
        F.col("_cut").isNull() | (F.col("cost_rank") <= F.col("_cut"))).drop("_cut")


def top_growing_drugs_year(drug: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The k drug descriptions whose cost grew most over the previous year."""
    y = F.col("year")
    g = drug.where((y == year) | (y == year - 1)).groupBy("bnf_description").agg(
        F.coalesce(F.sum(F.when(y == year, F.col("total_cost"))), F.lit(0)).cast("decimal(38,6)")
        .alias("cost"),
        F.coalesce(F.sum(F.when(y == year - 1, F.col("total_cost"))), F.lit(0))
        .cast("decimal(38,6)").alias("prev_cost"))
    return g.withColumn("growth", (F.col("cost") - F.col("prev_cost")).cast("decimal(38,6)")) \
        .orderBy(F.col("growth").desc(), F.col("bnf_description").asc()).limit(k)


def drug_cost_rank_within_month(drug: DataFrame) -> DataFrame:
    """Rank of every drug summary row by cost within its month, with its share."""
    period = Window.partitionBy("year", "month")
    return drug.select(
        "bnf_code", "bnf_description", "year", "month", "total_cost",
        F.rank().over(period.orderBy(F.col("total_cost").desc())).cast("int").alias("cost_rank"),
        _ratio(F.col("total_cost") * 100, F.sum("total_cost").over(period)).alias("cost_share_pct"))


# Time series -------------------------------------------------------------------

def practice_cost_month_over_month(practice: DataFrame) -> DataFrame:
    """Each practice-month's cost beside the previous calendar month's cost."""
    p = _calendar(practice.where(F.col("practice_code").isNotNull())).withColumn(
        "_m", month_index("year", "month"))
    w = Window.partitionBy("practice_code", "practice_name").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("total_cost").over(w))
    out = p.select("practice_code", "practice_name", "year", "month", "total_cost",
                   prev.alias("prev_cost"))
    change = (F.col("total_cost") - F.col("prev_cost")).cast("decimal(29,6)")
    return out.withColumn("change", change).withColumn(
        "change_pct", _ratio(F.col("change") * 100, F.col("prev_cost")))


def region_cumulative_cost(region: DataFrame) -> DataFrame:
    """Year-to-date cost and items per region, month by month."""
    w = (Window.partitionBy("regional_office_name", "year").orderBy("month")
         .rangeBetween(Window.unboundedPreceding, 0))
    return region.select(
        "regional_office_name", "year", "month", "total_cost", "total_items",
        F.sum("total_cost").over(w).cast("decimal(38,6)").alias("ytd_cost"),
        F.sum("total_items").over(w).cast("long").alias("ytd_items"))


def region_rolling_cost(region: DataFrame) -> DataFrame:
    """Three-month rolling mean of each region's monthly cost, across year ends."""
    r = _calendar(region).withColumn("_m", month_index("year", "month"))
    w = Window.partitionBy("regional_office_name").orderBy("_m").rangeBetween(-2, 0)
    n = F.count(F.lit(1)).over(w)
    return r.select(
        "regional_office_name", "year", "month", "total_cost",
        (F.sum("total_cost").over(w).cast("double") / n).alias("rolling_3m_cost"),
        n.cast("int").alias("n_months"))


def drug_cost_per_item_yoy(drug: DataFrame) -> DataFrame:
    """Cost per item of each drug code and month against the same month a year before."""
    per = drug.groupBy("bnf_code", "year", "month").agg(
        F.sum("total_items").cast("long").alias("total_items"),
        F.sum("total_cost").alias("_cost"))
    per = per.withColumn("cost_per_item", _ratio(F.col("_cost"), F.col("total_items")))
    w = Window.partitionBy("bnf_code", "month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("cost_per_item").over(w))
    out = per.select("bnf_code", "year", "month", "total_items", "cost_per_item",
                     prev.alias("prev_year_cost_per_item"))
    return out.withColumn(
        "yoy_pct", F.when(F.col("prev_year_cost_per_item") != 0,
                          (F.col("cost_per_item") / F.col("prev_year_cost_per_item") - 1) * 100))
