"""Silver published as a star schema: monthly facts, practices with versions, and drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators import history
from rxlake.schema import MONEY_SUM
from rxlake.sources import tables

PRACTICE_VALUES = ("practice_name", "regional_office_name", "postcode")


def drug_dimension(silver: DataFrame) -> DataFrame:
    """The description that most rows of each drug code carry, the greatest of equally frequent ones."""
    counted = silver.groupBy("bnf_code", "bnf_description").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("bnf_code").agg(F.max(F.struct("n", "bnf_description"))["bnf_description"].alias("bnf_description"))


def monthly_facts(silver: DataFrame, practices: DataFrame) -> DataFrame:
    """Items and costs by practice, drug and month, with the practice's version valid in that month."""
    facts = silver.groupBy("practice_code", "bnf_code", "year", "month").agg(
        F.sum("items").cast("long").alias("total_items"), F.sum("actual_cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("nic").cast(MONEY_SUM).alias("total_nic"))
    period = F.col("year") * 100 + F.col("month")
    versions = practices.select(F.col("practice_code").alias("code"), "version", "valid_from", "valid_to")
    valid = (F.col("practice_code") == F.col("code")) & (period >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (period <= F.col("valid_to")))
    return facts.join(versions, valid, "left").select(
        "practice_code", "version", "bnf_code", "total_items", "total_cost", "total_nic", "year", "month")


def described(facts: DataFrame, practices: DataFrame, drugs: DataFrame) -> DataFrame:
    """Each fact with its practice's values in that month and its drug's description."""
    return (facts.join(practices.select("practice_code", "version", *PRACTICE_VALUES), ["practice_code", "version"], "left")
            .join(drugs, "bnf_code", "left")
            .select("practice_code", "version", *PRACTICE_VALUES, "bnf_code", "bnf_description", "year", "month",
                    "total_items", "total_cost", "total_nic"))


def require_one_row_each(facts: DataFrame, practices: DataFrame, drugs: DataFrame) -> None:
    """Raise unless each fact has one drug and, where its practice is known, one version of it."""
    keys = ["practice_code", "bnf_code", "year", "month"]
    repeated = facts.groupBy(*keys).count().where("count > 1").count()
    repeated += practices.groupBy("practice_code", "version").count().where("count > 1").count()
    repeated += drugs.groupBy("bnf_code").count().where("count > 1").count()
    missing = described(facts, practices, drugs).where(
        "bnf_description is null or (practice_code is not null and version is null)").count()
    if repeated or missing:
        raise ValueError(f"{missing} facts lack a dimension row, {repeated} keys have several")


def publish(silver: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Write and register the three tables below ``root``, check them, and return the described facts.

    ``silver`` is read several times and should be stored. Rows without a calendar month are
    left out. Rows without a practice code are facts of one unknown practice.
    """
    spark, silver = silver.sparkSession, silver.where("year is not null and month between 1 and 12")

    def dimension(df: DataFrame, name: str) -> DataFrame:
        full = tables.qualified(name, database)
        df.write.option("path", f"{root}/{name}").saveAsTable(full)
        return spark.table(full)

    practices = dimension(history.practice_dimension(silver), "dim_practice")
    drugs = dimension(drug_dimension(silver), "dim_drug")
    facts = monthly_facts(silver, practices)
    tables.write_periods(facts, f"{root}/fact_prescribing")
    facts = spark.table(tables.register_partitioned(spark, "fact_prescribing", f"{root}/fact_prescribing", facts.schema, database))
    require_one_row_each(facts, practices, drugs)
    return described(facts, practices, drugs)
