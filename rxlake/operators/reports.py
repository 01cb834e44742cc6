"""Dashboard and saved reports over the gold tables.

Each report takes a gold DataFrame and a period. Period filters compare the
integer partition columns, so a report over a stored gold table reads only
that period's directories. Top-k reports sort on cost with the output keys
as tie-breaks (ascending, NULLs last), so their row sets are unique, and
Spark plans them as a bounded top-k rather than a global sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.values import round_ratio

# Default period of the month reports.
DEFAULT_YEAR = 2025
DEFAULT_MONTH = 6


def for_month(df: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Rows of one period; prunes period partitions of a stored table."""
    return df.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def current_year() -> int:
    return _dt.datetime.now(_dt.timezone.utc).year


def for_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Rows of one calendar year, the current one by default."""
    return df.where(F.col("year") == F.lit(current_year() if year is None else year))


def _desc_then(cost: str, *keys: str) -> list[Column]:
    return [F.col(cost).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def month_totals(practice: DataFrame, year: int = DEFAULT_YEAR,
                 month: int = DEFAULT_MONTH) -> DataFrame:
    """Headline items, cost and distinct practices of one month.

    Always one row; an empty period gives (NULL, NULL, 0).
    """
    return for_month(practice, year, month).agg(
        F.sum("total_items").cast("long").alias("total_items"),
        F.sum("total_cost").alias("total_cost"),
        F.count_distinct("practice_code").cast("long").alias("total_practices"),
    )


def top_drugs_month(drug: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                    k: int = 10) -> DataFrame:
    """The k costliest drug descriptions of a month, codes sharing one merged."""
    return (
        for_month(drug, year, month)
        .groupBy("bnf_description")
        .agg(F.sum("total_cost").alias("total_cost"),
             F.sum("total_items").cast("long").alias("total_items"))
        .orderBy(*_desc_then("total_cost", "bnf_description"))
        .limit(k)
    )


def region_costs_month(region: DataFrame, year: int = DEFAULT_YEAR,
                       month: int = DEFAULT_MONTH) -> DataFrame:
    """Cost and items of every region in a month, largest cost first."""
    return (
        for_month(region, year, month)
        .groupBy("regional_office_name")
        .agg(F.sum("total_cost").alias("total_cost"),
             F.sum("total_items").cast("long").alias("total_items"))
        .orderBy(*_desc_then("total_cost", "regional_office_name"))
    )


def top_practices_month(practice: DataFrame, year: int = DEFAULT_YEAR,
                        month: int = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """The k costliest practices of a month, by name and code."""
    return (
        for_month(practice, year, month)
        .groupBy("practice_name", "practice_code")
        .agg(F.sum("total_cost").alias("total_cost"),
             F.sum("total_items").cast("long").alias("total_items"))
        .orderBy(*_desc_then("total_cost", "practice_name", "practice_code"))
        .limit(k)
    )


def practice_detail_month(practice: DataFrame, year: int = DEFAULT_YEAR,
                          month: int = DEFAULT_MONTH, k: int = 20) -> DataFrame:
    """The k costliest practice summary rows of a month, as stored."""
    return (
        for_month(practice, year, month)
        .select("practice_name", "practice_code", "total_items", "total_cost", "total_nic",
                "avg_cost_per_item")
        .orderBy(*_desc_then("total_cost", "practice_name", "practice_code"))
        .limit(k)
    )


def top_drugs_year(drug: DataFrame, year: int | None = None, k: int = 10) -> DataFrame:
    """The k costliest drug descriptions over a calendar year."""
    return (
        for_year(drug, year)
        .groupBy("bnf_description")
        .agg(F.sum("total_cost").alias("total_cost"),
             F.sum("total_items").cast("long").alias("total_items"))
        .orderBy(*_desc_then("total_cost", "bnf_description"))
        .limit(k)
    )


def monthly_trend(region: DataFrame, year: int | None = None) -> DataFrame:
    """National items and cost per month of a year, in month order."""
    return (
        for_year(region, year)
        .groupBy("month")
        .agg(F.sum("total_items").cast("long").alias("total_items"),
             F.sum("total_cost").alias("total_cost"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def top_practices_year(practice: DataFrame, year: int | None = None, k: int = 10) -> DataFrame:
    """The k costliest practices over a calendar year, by name and code."""
    return (
        for_year(practice, year)
        .groupBy("practice_name", "practice_code")
        .agg(F.sum("total_cost").alias("total_cost"),
             F.sum("total_items").cast("long").alias("total_items"))
        .orderBy(*_desc_then("total_cost", "practice_name", "practice_code"))
        .limit(k)
    )


def regional_comparison(region: DataFrame, year: int | None = None) -> DataFrame:
    """Regions over a year: cost, items and the mean monthly cost per practice.

    The mean is unweighted over the non-NULL monthly values, which are
    already rounded; it is not rounded again.
    """
    avg = F.col("avg_cost_per_practice")
    return (
        for_year(region, year)
        .groupBy("regional_office_name")
        .agg(F.sum("total_cost").alias("total_cost"),
             F.sum("total_items").cast("long").alias("total_items"),
             (F.sum(avg).cast("double") / F.count(avg)).alias("avg_cost_per_practice"))
        .orderBy(*_desc_then("total_cost", "regional_office_name"))
    )


def region_cost_share(region: DataFrame, year: int = DEFAULT_YEAR,
                      month: int = DEFAULT_MONTH) -> DataFrame:
    """Each region's percentage of a month's national cost, with cost and items.

    The national total is a window over the month's few region rows, which
    are already aggregated, so the window holds one small partition.
    """
    by_region = region_costs_month(region, year, month)
    national = F.sum("total_cost").over(Window.partitionBy())
    return by_region.select(
        "regional_office_name", "total_cost", "total_items",
        round_ratio(F.col("total_cost") * 100, national).alias("cost_share_pct"),
    ).orderBy(*_desc_then("total_cost", "regional_office_name"))


REPORTS = {
    "month_totals": ("practice_summary", month_totals),
    "top_drugs_month": ("drug_summary", top_drugs_month),
    "region_costs_month": ("regional_trend", region_costs_month),
    "top_practices_month": ("practice_summary", top_practices_month),
    "practice_detail_month": ("practice_summary", practice_detail_month),
    "top_drugs_year": ("drug_summary", top_drugs_year),
    "monthly_trend": ("regional_trend", monthly_trend),
    "top_practices_year": ("practice_summary", top_practices_year),
    "regional_comparison": ("regional_trend", regional_comparison),
    "region_cost_share": ("regional_trend", region_cost_share),
}
