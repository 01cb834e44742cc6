"""Loading whole releases from logged replies, and removing stale files. All records are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from rxlake.plans import cleanup, refresh
from rxlake.plans.release_load import load_releases, stored_fields
from rxlake.sources.bronze import scan_layout, write_layout
from rxlake.sources.tables import ensure_database

LOG = ("request_id long, run_id long, resource_id string, req_offset long, req_limit int, include_total boolean,"
       " requested_at timestamp, http_status int, body string")


def log(run, release, total, pages, hour=0):
    """A probe and pages (offset, records) of one run."""
    at = lambda i: dt.datetime(2025, 1, 1, hour, i)
    body = lambda **result: json.dumps({"success": True, "result": result})
    rows = [(run * 100, run, release, 0, 1, True, at(0), 200, body(total=total, records=[{"_id": 1}]))]
    return rows + [(run * 100 + i, run, release, offset, 2, None, at(i), 200, body(records=records))
                   for i, (offset, records) in enumerate(pages, 1)]


def test_the_latest_complete_run_is_stored_with_every_field(spark, scratch):
    new = {"_id": 1, "ITEMS": "5 ", "Colour": "", "ítem": None, "nested": {"a": 1}, "NIC": 1.50}
    rows = [
        *log(1, "EPD_202501", 2, [(0, [{"_id": 1, "OLD": "x"}]), (2, [{"_id": 2}])], hour=1),
        *log(2, "EPD_202501", 2, [(0, [{"_id": 1, "OLD": "x"}]), (0, [new]), (2, [{"_id": 2}])], hour=5),
        *log(3, "EPD_202501", 3, [(0, [{"_id": 1}, {"_id": 2}])], hour=9),  # incomplete
        *log(4, "EPD_202502", 2, [(0, [{"_id": 1}, {"_id": 1}])]), *log(5, "EPD_202601", 1, [(0, [{"_id": 1}])]),
        *log(6, "EPD_SNOMED_202501", 1, [(0, [{"_id": 1}])])]
    root = f"{scratch}/bronze"
    assert load_releases(spark.createDataFrame(rows, LOG), root, 202501, 202512) == (["EPD_202501"], ["EPD_202502"])
    expected = [("EPD_202501", 1, "_id", "1"), ("EPD_202501", 1, "ITEMS", "5 "), ("EPD_202501", 1, "Colour", ""),
                ("EPD_202501", 1, "nested", '{"a": 1}'), ("EPD_202501", 1, "NIC", "1.5"), ("EPD_202501", 2, "_id", "2")]
    assert_same_rows(rows_of_spark(stored_fields(spark, root, ["EPD_202501"])), expected)
    # A later log without a complete run leaves the folder as it is.
    later = spark.createDataFrame(log(7, "EPD_202501", 9, [(0, [{"_id": 1}])]), LOG)
    assert load_releases(later, root, 202501, 202512) == ([], ["EPD_202501"])
    assert_same_rows(rows_of_spark(stored_fields(spark, root, ["EPD_202501"])), expected)
    assert stored_fields(spark, root, []).collect() == []


@pytest.fixture
def layout(spark, scratch):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    row = lambda release, batch, at, period, drug, items=1: (release, batch, at, period, drug, "d", items, 1.0, 2.0)
    rows = [
        row("EPD_202501", 1, late, 202501, "A"), row("EPD_202501", 1, late, 202501, "B"),
        row("EPD_202501", 2, early, 202501, "B"), row("EPD_202501", 2, early, 202501, "C", 4),  # stale; B stays
        row("EPD_202501", 2, early, 202412, "D"),  # the only row of its period
        row("EPD_202501", 2, early, 202411, "E"), row("EPD_202502", 1, early, 202411, "E"),  # also in another release
        row("EPD_202501", 2, early, 202410, "F", 0), row("EPD_202502", 1, early, 202410, "G"), row("EPD_202502", 1, early, 202502, "A")]
    layout = refresh.Layout(scratch)
    write_layout(spark.createDataFrame(rows, "resource_id string, batch_num int, file_written_at timestamp, YEAR_MONTH long,"
                                             " BNF_CODE string, BNF_DESCRIPTION string, ITEMS long, NIC double, ACTUAL_COST double"),
                 layout.bronze)
    return layout


def test_removing_stale_files_equals_a_full_refresh_without_them(spark, layout, scratch):
    ensure_database(spark, "cleanup_test", layout.catalog)
    at = dt.datetime(2025, 7, 1)
    refresh.refresh_releases(spark, layout, "cleanup_test", at=at)
    found = cleanup.remove_stale_files(spark, layout, "cleanup_test", at)
    assert_same_rows(rows_of_spark(found.select("year", "month", "rows_before", "rows_after", "items_before", "items_after",
                                                F.col("cost_before").cast("int"), F.col("cost_after").cast("int"))), [
        (2025, 1, 3, 2, 6, 2, 6, 4), (2024, 12, 1, 0, 1, 0, 2, 0), (2024, 11, 1, 1, 1, 1, 2, 2)])
    bronze = scan_layout(spark, layout.bronze)
    assert bronze.count() == 5 and bronze.where("resource_id = 'EPD_202501' and batch_num = 2").count() == 0
    names = ["silver", "practice_summary", "drug_summary", "regional_trend"]
    after = {n: sorted(map(str, spark.table(f"cleanup_test.{n}").collect())) for n in names}
    ensure_database(spark, "cleanup_again", f"{scratch}/again/catalog")
    refresh.full_refresh(spark, bronze, refresh.Layout(f"{scratch}/again"), "cleanup_again", at=at)
    assert after == {n: sorted(map(str, spark.table(f"cleanup_again.{n}").collect())) for n in names}
    assert cleanup.remove_stale_files(spark, layout, "cleanup_test", at).collect() == []
