"""Silver to gold: the practice, drug and regional monthly summaries.

Every gold key includes the period, so each summary is one aggregation with
partial (map-side) aggregation. Sums are exact decimals; the averages are
ratios of the sums rounded once, half away from zero, to two places.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.values import round_ratio
from rxlake.schema import MONEY_SUM, RATIO


def _stamp(at: _dt.datetime | None):
    return (F.current_timestamp() if at is None else F.lit(at).cast("timestamp")).alias(
        "gold_processed_at")


def practice_summary(silver: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Cost, items and ingredient cost per practice code, name and month.

    NULL codes and names form their own groups, and a code with two names
    gives two rows.
    """
    g = silver.groupBy("practice_code", "practice_name", "year", "month").agg(
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("items").cast("long").alias("total_items"),
        F.sum("nic").cast(MONEY_SUM).alias("total_nic"),
    )
    return g.select(
        "practice_code", "practice_name", "total_cost", "total_items", "total_nic",
        round_ratio("total_cost", "total_items").cast(RATIO).alias("avg_cost_per_item"),
        _stamp(at), "year", "month",
    )


def drug_summary(silver: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Items, cost, ingredient cost and distinct practices per drug and month.

    Codes sharing a description stay separate. ``num_practices`` counts
    distinct non-NULL practice codes, so a practice under two names counts
    once.
    """
    g = silver.groupBy("bnf_code", "bnf_description", "year", "month").agg(
        F.sum("items").cast("long").alias("total_items"),
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("nic").cast(MONEY_SUM).alias("total_nic"),
        F.count_distinct("practice_code").cast("long").alias("num_practices"),
    )
    return g.select(
        "bnf_code", "bnf_description", "total_items", "total_cost", "total_nic",
        "num_practices", _stamp(at), "year", "month",
    )


def regional_trend(silver: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Items, cost, distinct practices and cost per practice per region and month.

    A NULL region is its own group; a region with cost but no known practice
    has a NULL average.
    """
    g = silver.groupBy("regional_office_name", "year", "month").agg(
        F.sum("items").cast("long").alias("total_items"),
        F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.count_distinct("practice_code").cast("long").alias("num_practices"),
    )
    return g.select(
        "regional_office_name", "total_items", "total_cost", "num_practices",
        round_ratio("total_cost", "num_practices").cast(RATIO).alias("avg_cost_per_practice"),
        _stamp(at), "year", "month",
    )


GOLD_BUILDERS = {
    "practice_summary": practice_summary,
    "drug_summary": drug_summary,
    "regional_trend": regional_trend,
}


def gold_consistency_check(silver: DataFrame, practice: DataFrame, drug: DataFrame,
                           region: DataFrame) -> DataFrame:
    """Per silver period: item and cost totals of silver and each gold table.

    ``consistent`` is true when all four item sums agree and all four cost
    sums agree. Each input is reduced to one row per period before the
    joins, so the joins are on tiny inputs.
    """
    def totals(df: DataFrame, items: str, cost: str, prefix: str) -> DataFrame:
        return df.groupBy("year", "month").agg(
            F.sum(items).cast("long").alias(f"{prefix}_items"),
            F.sum(cost).cast(MONEY_SUM).alias(f"{prefix}_cost"),
        )

    out = totals(silver, "items", "actual_cost", "silver")
    for df, prefix in ((practice, "practice"), (drug, "drug"), (region, "region")):
        t = totals(df, "total_items", "total_cost", prefix)
        t = t.withColumnsRenamed({"year": f"_{prefix}_y", "month": f"_{prefix}_m"})
        out = out.join(
            t,
            out["year"].eqNullSafe(t[f"_{prefix}_y"]) & out["month"].eqNullSafe(t[f"_{prefix}_m"]),
            "left",
        ).drop(f"_{prefix}_y", f"_{prefix}_m")
    items = [F.col(f"{p}_items") for p in ("practice", "drug", "region")]
    costs = [F.col(f"{p}_cost") for p in ("practice", "drug", "region")]
    consistent = F.lit(True)
    for c in items:
        consistent = consistent & F.coalesce(c == F.col("silver_items"), F.lit(False))
    for c in costs:
        consistent = consistent & F.coalesce(c == F.col("silver_cost"), F.lit(False))
    return out.select(
        "year", "month", "silver_items", "silver_cost", "practice_items", "practice_cost",
        "drug_items", "drug_cost", "region_items", "region_cost", consistent.alias("consistent"),
    )
