"""How many practices were active in a span of months, and which stand out for long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.values import month_index


def _with_calendar_month(silver: DataFrame) -> DataFrame:
    """Rows with a practice code and a calendar month, which ``at`` numbers without gaps."""
    return silver.where("practice_code is not null and year is not null and month between 1 and 12").withColumn(
        "at", month_index("year", "month").cast("int"))


def _year_month(at: str) -> Column:
    """YYYYMM of a numbered month."""
    return (F.floor(F.col(at) / 12) * 100 + F.col(at) % 12 + 1).cast("int")


def monthly_practices(silver: DataFrame) -> DataFrame:
    """The practices of each month as bitmaps: nationally, for each region and for each drug.

    Practices are numbered in the order of their codes. That takes one task, whose rows are
    the practices of a country, however many records there are. A bitmap holds 32,768
    practices (``bucket`` says which). Bitmaps of several months can be united, while counts
    can't be added up, since most practices are active in many months.
    """
    rows = _with_calendar_month(silver)
    numbers = rows.select("practice_code").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("practice_code")).cast("long"))
    scopes = F.array(*[F.struct(F.lit(scope).alias("scope"), value.cast("string").alias("value")) for scope, value in (
        ("all", F.lit(None)), ("region", F.col("regional_office_name")), ("drug", F.col("bnf_code")))])
    return (rows.join(numbers, "practice_code").select("at", "number", F.inline(scopes))
            .groupBy("scope", "value", "at", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("practices")))


def practices_in_period(monthly: DataFrame, lengths: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Exact numbers of distinct practices in every span of ``lengths`` months.

    ``monthly`` is a stored result of ``monthly_practices``; nothing else is read. Spans end
    in each month from the first to the last of the table and may begin before the first.
    A region or drug without practices in a span has no row for it.
    """
    last = monthly.agg(F.max("at")).first()[0]

    def spans_with_month(n: int) -> Column:
        ends = F.sequence("at", F.least(F.col("at") + n - 1, F.lit(last).cast("int")))
        return F.transform(ends, lambda end: F.struct(end.alias("end"), F.lit(n).alias("n_months")))

    spans = F.flatten(F.array(*map(spans_with_month, sorted(set(lengths)))))
    united = (monthly.select("scope", "value", "bucket", "practices", F.inline(spans))
              .groupBy("scope", "value", "end", "n_months", "bucket").agg(F.bitmap_or_agg("practices").alias("practices")))
    return united.groupBy("scope", "value", _year_month("end").alias("last_month"), "n_months").agg(
        F.sum(F.bitmap_count("practices")).alias("num_practices"))


def persistent_high_prescribers(silver: DataFrame, least_months: int = 3, share: int = 10) -> DataFrame:
    """Practices whose share of items in a drug chapter stays among the highest for months.

    A practice is high in a chapter and month if fewer than one in ``share`` of the month's
    practices have a greater share there; equal shares are treated alike. Each unbroken run
    of at least ``least_months`` such calendar months is one row. Windows hold one row for
    each practice of a month, or for each month of a practice.
    """
    items = _with_calendar_month(silver).groupBy("practice_code", "at", F.substring("bnf_code", 1, 2).alias("chapter")).agg(
        F.sum("items").alias("items"))
    shares = items.withColumn("share", F.col("items") / F.sum("items").over(Window.partitionBy("practice_code", "at")))
    practices = items.groupBy("at").agg(F.count_distinct("practice_code").alias("n_practices"))
    greater = F.rank().over(Window.partitionBy("at", "chapter").orderBy(F.desc("share"))) - 1
    high = shares.withColumn("greater", greater).join(practices, "at").where(F.col("greater") * share < F.col("n_practices"))
    # Successive months are as far apart as their places in the row, so the difference stays the same.
    place = F.row_number().over(Window.partitionBy("practice_code", "chapter").orderBy("at"))
    return (high.withColumn("run", F.col("at") - place).groupBy("practice_code", "chapter", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).cast("int").alias("n_months"),
                 F.max("share").alias("highest_share"))
            .where(F.col("n_months") >= least_months)
            .select("practice_code", "chapter", _year_month("first").alias("first_month"),
                    _year_month("last").alias("last_month"), "n_months", "highest_share"))
