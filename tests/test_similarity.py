"""Groups of practices with nearly the same prescribing, against hand-made groups and all pairs."""

import pytest

from compare import data_dir, duck, rows_of_spark
from rxlake.operators import cleaning, similarity
from rxlake.operators.similarity_sql import PRACTICE_SIMILARITY_COMPONENTS_SQL

SILVER = "practice_code string, bnf_code string, actual_cost decimal(18,2), year int"


def silver_of(spark, costs, year=2024):
    return spark.createDataFrame([(p, d, c, year) for p, drugs in costs.items() for d, c in drugs.items()],
                                 "practice_code string, bnf_code string, cost double, year int").selectExpr(
        "practice_code", "bnf_code", "cast(cost as decimal(18,2)) actual_cost", "year")


@pytest.mark.parametrize("block", [2, 1024])
def test_groups_follow_links_through_others_and_over_blocks(spark, monkeypatch, block):
    # Made-up costs. P1 and P5 are alike only through P3; P2 and P4 differ in scale alone.
    monkeypatch.setattr(similarity, "BLOCK", block)
    silver = silver_of(spark, {
        "P1": {"a": 10.0, "b": 0.5}, "P3": {"a": 10.0, "b": 3.0}, "P5": {"a": 10.0, "b": 6.0},
        "P2": {"c": 1.0, "d": 2.0}, "P4": {"c": 100.0, "d": 200.0},
        "P6": {"e": 5.0}, "P7": {"a": 0.0}, None: {"e": 5.0}})
    silver = silver.unionByName(silver_of(spark, {"P6": {"c": 50.0, "d": 100.0}}, year=2023))
    found = similarity.practice_similarity_components(silver, 2024)
    assert sorted(map(tuple, found.collect())) == [
        ("P1", "P1", 3), ("P2", "P2", 2), ("P3", "P1", 3), ("P4", "P2", 2), ("P5", "P1", 3)]
    exact = similarity.practice_similarity_components(silver, 2024, threshold=1.0)
    assert sorted(map(tuple, exact.collect())) == [("P2", "P2", 2), ("P4", "P2", 2)]


def test_no_practices_give_no_groups(spark):
    assert similarity.practice_similarity_components(spark.createDataFrame([], SILVER), 2024).collect() == []


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_groups_equal_those_of_all_pairs(spark, sf):
    silver = cleaning.bronze_to_silver(spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet"))
    found = rows_of_spark(similarity.practice_similarity_components(silver, 2024))
    assert sorted(found) == sorted(duck(data_dir(sf)).execute(PRACTICE_SIMILARITY_COMPONENTS_SQL).fetchall())
