"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``epd_bronze.parquet``,
``api_replies.parquet``, ``epd_resources.parquet``). Jobs that write tables
keep them in a fresh folder below the session's shared checkpoint folder.
Silver and gold are computed by the same operators the refresh jobs use;
reports run on the gold summaries derived from the bronze table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from rxlake.functions.values import in_period
from rxlake.operators import (activity, analytics, audits, cleaning, comparisons, corrections, history, ingest,
                              modelling, reports, similarity, summaries)
from rxlake.plans import release_load, star_schema
from rxlake.plans.refresh import Layout, build_gold, write_silver
from rxlake.session import new_work_dir
from rxlake.sources import api, tables
from rxlake.sources.bronze import read_table

# Default year of the yearly reports: the last complete calendar year of the
# current releases (the current calendar year may have no data yet).
DEFAULT_REPORT_YEAR = 2024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/{name}.parquet")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "epd_bronze")


def silver(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    return cleaning.bronze_to_silver(bronze(spark, tables_dir), at=at)


def gold(spark: SparkSession, tables_dir: str, name: str, year: int | None = None,
         month: int | None = None) -> DataFrame:
    """A gold summary; with a period, only that period's records are read and cleaned."""
    records = bronze(spark, tables_dir)
    if year is not None:
        records = records.where(in_period("YEAR_MONTH", year, month))
    return summaries.GOLD_BUILDERS[name](cleaning.bronze_to_silver(records))


def stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written once to the shared folder, for analyses that read it in several branches."""
    path = f"{new_work_dir(spark, 'silver')}/silver"
    return tables.materialize(silver(spark, tables_dir), path, partition_by=("year", "month"))


def decoded_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply log with page bodies decoded once and stored in the shared folder."""
    path = f"{new_work_dir(spark, 'replies')}/decoded"
    return tables.materialize(api.with_pages(replies(spark, tables_dir)), path)


# Cleaning -----------------------------------------------------------------

def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(bronze(spark, tables_dir))


def cleaning_funnel_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel_by_resource(bronze(spark, tables_dir))


def bronze_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records, also stored as a quarantine folder partitioned by reason."""
    df = cleaning.bronze_rejects(bronze(spark, tables_dir))
    path = f"{new_work_dir(spark, 'quarantine')}/rejects"
    df.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Gold ---------------------------------------------------------------------

def _own_database(spark: SparkSession, layout: Layout) -> str:
    """A catalog database for one run, so that published tables stay as they are."""
    name = layout.root.rsplit("/", 1)[-1].replace("-", "_")
    tables.ensure_database(spark, name, layout.catalog)
    return name


def _stored_gold(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    layout = Layout(new_work_dir(spark, name))
    write_silver(bronze(spark, tables_dir), layout.silver)
    stored = tables.read_periods(spark, layout.silver)
    return spark.table(build_gold(spark, stored, layout, _own_database(spark, layout), names=(name,))[name])


def gold_practice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_gold(spark, tables_dir, "practice_summary")


def gold_drug_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_gold(spark, tables_dir, "drug_summary")


def gold_regional_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_gold(spark, tables_dir, "regional_trend")


def gold_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks stored gold against stored silver, period by period."""
    layout = Layout(new_work_dir(spark, "consistency"))
    write_silver(bronze(spark, tables_dir), layout.silver)
    s = tables.read_periods(spark, layout.silver)
    names = build_gold(spark, s, layout, _own_database(spark, layout))
    return summaries.gold_consistency_check(
        s, spark.table(names["practice_summary"]), spark.table(names["drug_summary"]),
        spark.table(names["regional_trend"]))


def register_gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and registers gold, then lists each table's visible partitions."""
    layout = Layout(new_work_dir(spark, "gold"))
    write_silver(bronze(spark, tables_dir), layout.silver)
    names = build_gold(spark, tables.read_periods(spark, layout.silver), layout,
                       _own_database(spark, layout))
    from pyspark.sql import functions as F

    parts = [tables.table_partitions(spark, full).select(F.lit(name).alias("table_name"), "*")
             for name, full in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reports ------------------------------------------------------------------

def month_totals(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR,
                 month: int = reports.DEFAULT_MONTH) -> DataFrame:
    return reports.month_totals(gold(spark, tables_dir, "practice_summary", year, month), year, month)


def top_drugs_month(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR,
                    month: int = reports.DEFAULT_MONTH, k: int = 10) -> DataFrame:
    return reports.top_drugs_month(gold(spark, tables_dir, "drug_summary", year, month), year, month, k)


def region_costs_month(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR,
                       month: int = reports.DEFAULT_MONTH) -> DataFrame:
    return reports.region_costs_month(gold(spark, tables_dir, "regional_trend", year, month), year, month)


def top_practices_month(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR,
                        month: int = reports.DEFAULT_MONTH, k: int = 10) -> DataFrame:
    return reports.top_practices_month(gold(spark, tables_dir, "practice_summary", year, month), year, month, k)


def practice_detail_month(spark: SparkSession, tables_dir: str,
                          year: int = reports.DEFAULT_YEAR, month: int = reports.DEFAULT_MONTH,
                          k: int = 20) -> DataFrame:
    return reports.practice_detail_month(gold(spark, tables_dir, "practice_summary", year, month), year,
                                         month, k)


def top_drugs_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_REPORT_YEAR,
                   k: int = 10) -> DataFrame:
    return reports.top_drugs_year(gold(spark, tables_dir, "drug_summary", year), year, k)


def monthly_trend(spark: SparkSession, tables_dir: str,
                  year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return reports.monthly_trend(gold(spark, tables_dir, "regional_trend", year), year)


def top_practices_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_REPORT_YEAR,
                       k: int = 10) -> DataFrame:
    return reports.top_practices_year(gold(spark, tables_dir, "practice_summary", year), year, k)


def regional_comparison(spark: SparkSession, tables_dir: str,
                        year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return reports.regional_comparison(gold(spark, tables_dir, "regional_trend", year), year)


def region_cost_share(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR,
                      month: int = reports.DEFAULT_MONTH) -> DataFrame:
    return reports.region_cost_share(gold(spark, tables_dir, "regional_trend", year, month), year, month)


def report_csv_export(spark: SparkSession, tables_dir: str, report: str = "top_drugs_month",
                      **params) -> DataFrame:
    """Runs a named report over registered gold tables and stores it as CSV.

    Returns the rows read back from the stored files with the report's own
    schema.
    """
    layout = Layout(new_work_dir(spark, "report"))
    write_silver(bronze(spark, tables_dir), layout.silver)
    source, fn = reports.REPORTS[report]
    names = build_gold(spark, tables.read_periods(spark, layout.silver), layout,
                       _own_database(spark, layout), names=(source,))
    result = fn(spark.table(names[source]), **params)
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return tables.write_csv_result(result, f"{layout.results}/{report}/{run}")


# Bronze and catalogue audits ---------------------------------------------------

def overlapping_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.overlapping_file_duplicates(bronze(spark, tables_dir))


def stale_bronze_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.stale_bronze_batches(bronze(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_records(bronze(spark, tables_dir))


def release_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.release_missing_columns(bronze(spark, tables_dir))


def resources_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.resources_to_fetch(table(spark, tables_dir, "epd_resources"),
                                     bronze(spark, tables_dir))


def monthly_release_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases that need attention after a monthly run, and why."""
    return audits.release_alarms(
        resources_to_fetch(spark, tables_dir), replies(spark, tables_dir), api_run_coverage(spark, tables_dir),
        stale_bronze_batches(spark, tables_dir), cleaning_funnel_by_resource(spark, tables_dir))


# Analyses of silver ------------------------------------------------------------

def _on_silver(fn, stored: bool = False):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn((stored_silver if stored else silver)(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _on_gold(name: str, fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(gold(spark, tables_dir, name))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


practice_name_variants = _on_silver(analytics.practice_name_variants)
drug_description_collisions = _on_silver(analytics.drug_description_collisions)
practice_region_changes = _on_silver(analytics.practice_region_changes)
practice_missing_months = _on_silver(analytics.practice_missing_months, stored=True)
drug_first_last_seen = _on_silver(analytics.drug_first_last_seen)
unusual_cost_per_item_lines = _on_silver(analytics.unusual_cost_per_item_lines, stored=True)
cost_per_item_outlier_practices = _on_silver(analytics.cost_per_item_outlier_practices, stored=True)
nic_discount_by_drug_year = _on_silver(analytics.nic_discount_by_drug_year)
approx_practices_per_drug = _on_silver(analytics.approx_practices_per_drug)
approx_cost_per_item_quantiles = _on_silver(analytics.approx_cost_per_item_quantiles)
bnf_chapter_monthly_cost = _on_silver(analytics.bnf_chapter_monthly_cost)
practice_drug_concentration = _on_silver(analytics.practice_drug_concentration)
drug_practice_reach = _on_silver(analytics.drug_practice_reach, stored=True)
practice_share_of_region = _on_silver(analytics.practice_share_of_region, stored=True)
quarterly_region_rollup = _on_silver(analytics.quarterly_region_rollup)
top_drugs_per_region_month = _on_silver(analytics.top_drugs_per_region_month)
drug_cost_rank_within_month = _on_gold("drug_summary", analytics.drug_cost_rank_within_month)
practice_cost_month_over_month = _on_gold("practice_summary",
                                          analytics.practice_cost_month_over_month)
region_cumulative_cost = _on_gold("regional_trend", analytics.region_cumulative_cost)
region_rolling_cost = _on_gold("regional_trend", analytics.region_rolling_cost)
drug_cost_per_item_yoy = _on_gold("drug_summary", analytics.drug_cost_per_item_yoy)


def drug_cost_pareto(spark: SparkSession, tables_dir: str, year: int = DEFAULT_REPORT_YEAR,
                     threshold: float = 0.8) -> DataFrame:
    return analytics.drug_cost_pareto(silver(spark, tables_dir), year, threshold)


def top_growing_drugs_year(spark: SparkSession, tables_dir: str,
                           year: int = DEFAULT_REPORT_YEAR, k: int = 10) -> DataFrame:
    return analytics.top_growing_drugs_year(gold(spark, tables_dir, "drug_summary"), year, k)


# Record API reply log ----------------------------------------------------------

def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "api_replies")


def api_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.api_run_coverage(decoded_log(spark, tables_dir))


def ingest_resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_resume_plan(decoded_log(spark, tables_dir))


def api_field_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.api_field_type_drift(decoded_log(spark, tables_dir))


def api_request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.api_request_errors(replies(spark, tables_dir))


def api_records_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.api_records_to_silver(api.api_records(replies(spark, tables_dir)))


def release_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.release_corrections(decoded_log(spark, tables_dir))


def api_pages_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw record rows of every run; complete runs are also written as bronze."""
    layout = Layout(new_work_dir(spark, "ingest"))
    r = decoded_log(spark, tables_dir)
    ingest.write_complete_runs(r, layout.bronze)
    return api.api_records(r)


# Modelling ---------------------------------------------------------------------

def monthly_cost_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    return modelling.monthly_cost_forecast(gold(spark, tables_dir, "regional_trend"), horizon)


def practice_clusters_by_drug_mix(spark: SparkSession, tables_dir: str,
                                  year: int = DEFAULT_REPORT_YEAR, k: int = 6) -> DataFrame:
    return modelling.practice_clusters_by_drug_mix(stored_silver(spark, tables_dir), year, k)


# History and comparisons ----------------------------------------------------

def published_figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.published_figure_revisions(bronze(spark, tables_dir))


def practice_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The practice dimension, written and registered as a table."""
    layout = Layout(new_work_dir(spark, "practices"))
    name = tables.qualified("practice_dimension", _own_database(spark, layout))
    history.practice_dimension(silver(spark, tables_dir)).write.option(
        "path", f"{layout.root}/practice_dimension").saveAsTable(name)
    return spark.table(name)


def practice_price_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.practice_price_savings(silver(spark, tables_dir))


def regional_cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.regional_cost_change_drivers(silver(spark, tables_dir))


def practices_in_period(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Distinct practices of spans of months, counted from a stored monthly summary."""
    path = f"{new_work_dir(spark, 'practices-by-month')}/monthly"
    monthly = tables.materialize(activity.monthly_practices(stored_silver(spark, tables_dir)), path)
    return activity.practices_in_period(monthly, lengths)


def persistent_high_prescribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.persistent_high_prescribers(silver(spark, tables_dir))


def practice_similarity_components(spark: SparkSession, tables_dir: str, year: int = DEFAULT_REPORT_YEAR,
                                   threshold: float = 0.95) -> DataFrame:
    """Practices with nearly the same prescribing in a year; only that year's records are read."""
    records = bronze(spark, tables_dir).where(in_period("YEAR_MONTH", year, None))
    return similarity.practice_similarity_components(cleaning.bronze_to_silver(records), year, threshold)


def prescribing_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and dimensions, written and registered; returns the facts with their dimension values."""
    layout = Layout(new_work_dir(spark, "star"))
    return star_schema.publish(stored_silver(spark, tables_dir), layout.root, _own_database(spark, layout))


def historical_release_load(spark: SparkSession, tables_dir: str, first: int = 202301, last: int = 202512) -> DataFrame:
    """Fields of all records of the releases between two periods, read back from their stored folders."""
    root = f"{new_work_dir(spark, 'releases')}/bronze"
    written, _ = release_load.load_releases(replies(spark, tables_dir), root, first, last)
    return release_load.stored_fields(spark, root, written)
