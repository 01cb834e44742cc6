"""How published figures and practices changed over time.

Both work on rows that are aggregated first, so their windows hold a few rows for each
month or practice, never raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.operators.audits import RELEASE_ID
from rxlake.operators.cleaning import COPIES, classify, normalised_records, record_names, silver_from_classified
from rxlake.schema import MONEY_SUM


def published_figure_revisions(bronze: DataFrame) -> DataFrame:
    """Items and cost of each month as of every release that added rows to it.

    A record belongs to the first release that holds it, so one delivered again later counts
    once. The first figures of a month are revision 1. Only monthly releases count, in the
    order of their periods; the order of files within a release doesn't matter.
    """
    records = normalised_records(bronze.where(F.col("resource_id").rlike(RELEASE_ID)))
    first = records.groupBy(*record_names(records)).agg(
        F.min(F.substring("resource_id", 5, 6).cast("int")).alias("release_period"), F.count(F.lit(1)).alias(COPIES))
    added = silver_from_classified(classify(first)).groupBy("release_period", "year", "month").agg(
        F.count(F.lit(1)).alias("added_rows"), F.sum("items").alias("items"), F.sum("actual_cost").alias("cost"))
    so_far = Window.partitionBy("year", "month").orderBy("release_period")
    return added.select(
        "release_period", "year", "month", F.row_number().over(so_far).alias("revision"), "added_rows",
        F.sum("items").over(so_far).cast("long").alias("total_items"),
        F.sum("cost").over(so_far).cast(MONEY_SUM).alias("total_cost"))


def practice_dimension(silver: DataFrame) -> DataFrame:
    """Name, region and postcode of each practice with the months for which they hold.

    In each month with rows, a practice has the values that most of its rows carry (the
    greatest of equally frequent ones); a value that no row carries is that of the month
    before. Months with equal values form a version. Versions of a practice leave no gap and
    don't overlap, and the last one is open (``valid_to`` is NULL). Names are compared
    without outer spaces and in upper case. Rows without a practice code or a calendar month
    are left out.
    """
    month = ["practice_code", "period"]
    values = {"practice_name": F.upper(F.trim("practice_name")), "regional_office_name": F.col("regional_office_name"),
              "postcode": F.col("postcode")}
    counted = (silver.where("practice_code is not null and year is not null and month between 1 and 12")
               .select("practice_code", (F.col("year") * 100 + F.col("month")).alias("period"),
                       *[value.alias(name) for name, value in values.items()])
               .groupBy(*month, *values).agg(F.count(F.lit(1)).alias("n")))
    each = counted.select(*month, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in values])).alias("of")).groupBy(
        *month, "of").agg(F.sum("n").alias("n"))
    most = lambda name: F.max(F.when((F.col("of.name") == name) & F.col("of.value").isNotNull(),
                                     F.struct("n", "of.value")))["value"]
    monthly = each.groupBy(*month).agg(*[most(name).alias(name) for name in values])

    by_month = Window.partitionBy("practice_code").orderBy("period")
    monthly = monthly.select(*month, *[F.last(name, ignorenulls=True).over(by_month).alias(name) for name in values])
    same = F.lag("period").over(by_month).isNotNull()
    for name in values:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(by_month))
    versions = (monthly.withColumn("starts", (~same).cast("int"))
                .withColumn("version", F.sum("starts").over(by_month).cast("int"))
                .groupBy("practice_code", "version", *values).agg(F.min("period").alias("valid_from")))
    following = F.lead("valid_from").over(Window.partitionBy("practice_code").orderBy("version"))
    before = F.when(following % 100 == 1, following - 89).otherwise(following - 1)
    return versions.select("practice_code", "version", *values, "valid_from", before.alias("valid_to"))
