"""What the publisher changed in a release between two fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.operators.ingest import api_records_to_silver, api_run_coverage
from rxlake.schema import MONEY_SUM
from rxlake.sources import api


def last_two_complete_runs(replies: DataFrame) -> DataFrame:
    """The latest two complete runs of each release that has two; ``place`` 1 is the later one."""
    began = replies.groupBy("run_id").agg(F.min("requested_at").alias("began"))
    release = Window.partitionBy("resource_id")
    return (api_run_coverage(replies).where("complete and resource_id is not null").join(began, "run_id")
            .withColumns({"place": F.row_number().over(release.orderBy(F.desc("began"), F.desc("run_id"))),
                          "n": F.count(F.lit(1)).over(release)})
            .where("n > 1 and place <= 2").select("run_id", "resource_id", "place"))


def release_corrections(replies: DataFrame) -> DataFrame:
    """Items and costs by practice and drug that differ between a release's last two complete runs.

    Cleaned records of both runs are summed side by side in one aggregation, so neither is
    joined with the other. ``change`` tells whether only the later run has such records
    (added), only the earlier (removed), or both (changed).
    """
    records = api_records_to_silver(api.api_records(replies)).join(last_two_complete_runs(replies), "run_id")
    of = lambda place, column: F.coalesce(F.sum(F.when(F.col("place") == place, F.col(column))), F.lit(0))
    sums = records.groupBy("resource_id", "year_month", "practice_code", "bnf_code").agg(
        F.max("place").alias("earliest"), F.min("place").alias("latest"),
        of(2, "items").cast("long").alias("items_before"), of(1, "items").cast("long").alias("items_after"),
        of(2, "actual_cost").cast(MONEY_SUM).alias("cost_before"), of(1, "actual_cost").cast(MONEY_SUM).alias("cost_after"))
    change = F.when(F.col("earliest") == 1, "added").when(F.col("latest") == 2, "removed").otherwise("changed")
    return sums.where("items_before <> items_after or cost_before <> cost_after").select(
        "resource_id", "year_month", "practice_code", "bnf_code", change.alias("change"),
        "items_before", "items_after", "cost_before", "cost_after")
