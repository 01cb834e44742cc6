"""The star schema: versions follow renamed practices, and totals stay those of silver."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from rxlake.operators import cleaning
from rxlake.plans import star_schema
from rxlake.sources import tables

SILVER = ("practice_code string, practice_name string, regional_office_name string, postcode string, bnf_code string, "
          "bnf_description string, items long, actual_cost decimal(18,6), nic decimal(18,6), year int, month int")


def database(spark, scratch):
    name = "star_" + scratch.rsplit("-", 1)[-1].lower()
    tables.ensure_database(spark, name, f"{scratch}/catalog")
    return name


def test_facts_have_the_version_of_their_month(spark, scratch):
    # All names, codes and amounts are made up for the test.
    row = lambda code, name, drug, text, items, month: (code, name, "N", "X1", drug, text, items, Decimal(items), Decimal(2 * items), 2025, month)
    silver = spark.createDataFrame([
        row("P1", "alder", "D1", "old", 1, 1), row("P1", "alder", "D1", "new", 2, 1), row("P1", "BIRCH", "D1", "new", 4, 2),
        row(None, "nobody", "D1", "new", 8, 2), row("P1", None, "", "none", 16, 3), row("P2", "elm", "D1", "new", 32, 13)], SILVER)
    found = star_schema.publish(silver, f"{scratch}/star", database(spark, scratch))
    assert {tuple(r) for r in found.collect()} == {
        ("P1", 1, "ALDER", "N", "X1", "D1", "new", 2025, 1, 3, Decimal(3), Decimal(6)),
        ("P1", 2, "BIRCH", "N", "X1", "D1", "new", 2025, 2, 4, Decimal(4), Decimal(8)),
        (None, None, None, None, None, "D1", "new", 2025, 2, 8, Decimal(8), Decimal(16)),
        ("P1", 2, "BIRCH", "N", "X1", "", "none", 2025, 3, 16, Decimal(16), Decimal(32))}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_totals_stay_those_of_silver(spark, sf, scratch):
    silver = tables.materialize(cleaning.bronze_to_silver(spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet")), f"{scratch}/silver")
    name = database(spark, scratch)
    found = star_schema.publish(silver, f"{scratch}/star", name)
    sums = lambda df, *columns: {tuple(r) for r in df.groupBy("year", "month").agg(*[F.sum(c) for c in columns]).collect()}
    assert sums(found, "total_items", "total_cost", "total_nic") == sums(
        silver.where("month between 1 and 12"), "items", "actual_cost", "nic")
    facts, practices, drugs = (spark.table(f"{name}.{t}") for t in ("fact_prescribing", "dim_practice", "dim_drug"))
    for broken in ((facts, practices, drugs.limit(1)), (facts, practices, drugs.union(drugs)),
                   (facts.withColumn("version", F.lit(None).cast("int")), practices, drugs)):
        with pytest.raises(ValueError, match="dimension row"):
            star_schema.require_one_row_each(*broken)
