"""Costs of practices and regions compared with a benchmark or an earlier month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.schema import MONEY_SUM


def practice_price_savings(silver: DataFrame, share: int = 10) -> DataFrame:
    """What each practice would have saved at the price that the cheapest practices paid.

    A practice's price for a drug and month is its cost by quantity. The benchmark is the
    price at position n / ``share``, rounded up, among the n practices in ascending order of
    price. Dearer practices could have saved the difference. Rows without a practice code or
    a positive, finite quantity are left out. The window holds one row for each practice
    that prescribed a drug in a month.
    """
    quantity = F.col("total_quantity")
    paid = (silver.where(F.col("practice_code").isNotNull() & (quantity > 0) & (quantity < float("inf")) & ~F.isnan(quantity))
            .groupBy("practice_code", "bnf_code", "year", "month")
            .agg(F.sum("actual_cost").alias("cost"), F.sum("total_quantity").alias("quantity"))
            .withColumn("price", F.col("cost").cast("double") / F.col("quantity")))
    drug = Window.partitionBy("bnf_code", "year", "month")
    ranked = paid.withColumns({"place": F.row_number().over(drug.orderBy("price")), "n": F.count(F.lit(1)).over(drug)})
    benchmark = F.max(F.when(F.col("place") == F.ceil(F.col("n") / share), F.col("price"))).over(drug)
    saving = F.greatest(F.lit(0.0), F.col("cost").cast("double") - benchmark * F.col("quantity"))
    return ranked.withColumn("saving", saving).groupBy("practice_code", "year", "month").agg(
        F.count(F.lit(1)).alias("n_drugs"), F.sum("cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("saving").alias("possible_saving"))


def regional_cost_change_drivers(silver: DataFrame) -> DataFrame:
    """Each region's cost change since the same month a year earlier, split into four effects.

    ``volume_effect`` is the change in items at the earlier cost per item, ``price_effect`` the
    change in cost per item at the present items, both over drugs prescribed in both months;
    ``new_drugs`` and ``dropped_drugs`` are the cost of the others. They add up to the change.
    Months without rows a year earlier give no row. Both months meet in one aggregation, in
    which a NULL region is a region of its own.
    """
    keys = ["regional_office_name", "year", "month"]
    monthly = silver.where("year is not null and month is not null").groupBy(*keys, "bnf_code").agg(
        F.sum("items").alias("items"), F.sum("actual_cost").alias("cost"))
    at = lambda year, now, before: monthly.select(
        "regional_office_name", year.alias("year"), "month", "bnf_code",
        *[(F.col(c) if side else F.lit(None).cast(monthly.schema[c].dataType)).alias(f"{c}{end}")
          for side, end in ((now, ""), (before, "_0")) for c in ("items", "cost")])
    both = at(F.col("year"), True, False).unionByName(at(F.col("year") + 1, False, True)).groupBy(*keys, "bnf_code").agg(
        *[F.max(c).alias(c) for c in ("items", "cost", "items_0", "cost_0")])
    number = lambda c: F.col(c).cast("double")
    unit = number("cost_0") / number("items_0")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return (both.groupBy(*keys).agg(
        total("cost").cast(MONEY_SUM).alias("total_cost"), total("cost_0").cast(MONEY_SUM).alias("prev_cost"),
        total((number("items") - number("items_0")) * unit).cast("double").alias("volume_effect"),
        total(number("cost") - number("items") * unit).cast("double").alias("price_effect"),
        total(F.when(F.col("items_0").isNull(), F.col("cost"))).cast(MONEY_SUM).alias("new_drugs"),
        (-total(F.when(F.col("items").isNull(), F.col("cost_0")))).cast(MONEY_SUM).alias("dropped_drugs"),
        F.count("items").alias("n"), F.count("items_0").alias("n_0"))
        .where("n > 0 and n_0 > 0").drop("n", "n_0"))
