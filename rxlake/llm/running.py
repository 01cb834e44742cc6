"""Running sums over large groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 20_000


def running_sum(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    The first column of ``order`` must hold 64-bit hashes. Their leading bits cut each
    group into parts of about 20,000 rows. Sums of parts are added up first, then rows
    within each part, so no task holds a whole group. ``group`` must not be NULL.
    """
    n = rows.count()
    bits = max(0, (n // PART_ROWS).bit_length())
    part = F.shiftrightunsigned(order[0], 64 - bits) if bits else F.lit(0).cast("long")
    rows = rows.withColumn("_part", part)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inner.join(parts, [group, "_part"]).withColumn(name, F.col("_before") + F.col("_within")).drop(
        "_part", "_before", "_within")
