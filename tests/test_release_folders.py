import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxlake.functions.values import in_period, split_period
from rxlake.operators import cleaning
from rxlake.sources.bronze import register_folders, scan_folders, write_folders


def _file(root, release, batch, **columns):
    # Made-up records of one fetched page.
    os.makedirs(f"{root}/{release}", exist_ok=True)
    pq.write_table(pa.table(columns), f"{root}/{release}/batch_{batch:04d}.parquet")


def test_plain_folders_with_either_header_spelling(spark, scratch):
    _file(scratch, "EPD_202505", 1, YEAR_MONTH=[202505], BNF_CODE=["A"], BNF_DESCRIPTION=["a"],
          ITEMS=[2], NIC=[1.0], ACTUAL_COST=[0.5])
    _file(scratch, "EPD_202506", 1, **{"Year Month": [202506, 202506], "BNF Code": ["B", "C"],
                                       "BNF Description": ["b", "c"], "Items": [3.0, None],
                                       "NIC": [2.0, 2.0], "Actual-Cost": [1.5, 1.5]})
    _file(scratch, "EPD_202506", 12, **{"Year Month": [202506], "BNF Code": ["D"], "BNF Description": ["d"],
                                        "Items": [4.0], "NIC": [2.0], "Actual-Cost": [1.5]})
    _file(scratch, "TMP_202506", 1, YEAR_MONTH=[202506], BNF_CODE=["Z"], BNF_DESCRIPTION=["z"], ITEMS=[1],
          NIC=[1.0], ACTUAL_COST=[1.0])
    bronze = scan_folders(spark, scratch)
    assert sorted((r.resource_id, r.batch_num, r.BNF_CODE) for r in bronze.collect()) == [
        ("EPD_202505", 1, "A"), ("EPD_202506", 1, "B"), ("EPD_202506", 1, "C"), ("EPD_202506", 12, "D")]
    silver = cleaning.bronze_to_silver(bronze)
    assert sorted((r.bnf_code, r.year_month, r.items, float(r.actual_cost), r.month) for r in silver.collect()) == [
        ("A", 202505, 2, 0.5, 5), ("B", 202506, 3, 1.5, 6), ("D", 202506, 4, 1.5, 6)]


def test_two_headers_with_one_name_fail(spark, scratch):
    _file(scratch, "EPD_202506", 1, **{"Year Month": [202506], "YEAR_MONTH": [202506], "BNF_CODE": ["A"]})
    with pytest.raises(ValueError, match="both normalise to"):
        cleaning.bronze_to_silver(scan_folders(spark, scratch))


def test_files_of_one_release_may_differ_in_types(spark, scratch):
    record = {"BNF_CODE": ["A"], "BNF_DESCRIPTION": ["a"], "NIC": [1.0], "ACTUAL_COST": [0.5]}
    _file(scratch, "EPD_202505", 1, YEAR_MONTH=[202505], ITEMS=[2], **record)
    _file(scratch, "EPD_202505", 2, YEAR_MONTH=[202505.0, None], ITEMS=[2.0, 1.0], **{k: v * 2 for k, v in record.items()})
    _file(scratch, "EPD_202505", 3, YEAR_MONTH=[202505] * 3, ITEMS=[1.0000001, 1.5, 3.0], **{k: v * 3 for k, v in record.items()})
    _file(scratch, "EPD_202505", 4, YEAR_MONTH=[202505], ITEMS=[7], NIC=[1], ACTUAL_COST=[1], BNF_CODE=["B"], BNF_DESCRIPTION=["b"])
    bronze = scan_folders(spark, scratch)
    assert dict(bronze.dtypes)["YEAR_MONTH"] == "bigint" and bronze.count() == 7
    silver = cleaning.bronze_to_silver(bronze).collect()
    assert sorted((r.bnf_code, r.year_month, r.items) for r in silver) == [("A", 202505, 2), ("A", 202505, 3), ("B", 202505, 7)]


def test_no_matching_folder_is_said_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError, match="EPD_"):
        scan_folders(spark, scratch)


@pytest.mark.parametrize("kind, values", [("string", ["1.0000001", "1.5", "2.0", "3", "1e1", "0"]),
                                          ("double", [1.0000001, 1.5, 2.0, 3.0, 10.0, 0.0])])
def test_only_whole_items_are_valid(spark, kind, values):
    rows = [("EPD_202505", 202505, str(i), "d", v, 1.0, 1.0) for i, v in enumerate(values)]
    bronze = spark.createDataFrame(rows, f"resource_id string, YEAR_MONTH long, BNF_CODE string, BNF_DESCRIPTION string,"
                                         f" ITEMS {kind}, NIC double, ACTUAL_COST double")
    assert sorted(r["items"] for r in cleaning.bronze_to_silver(bronze).collect()) == [2, 3, 10]


def test_folders_are_written_whole_and_registered(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "resource_id string, YEAR_MONTH long, NIC double")
    root = f"{scratch}/bronze"
    assert write_folders(rows(("EPD_202501", 1, 1.0), ("EPD_202501", 2, 1.0), ("EPD_202502", 3, 1.0)), root, f"{scratch}/a") == [
        "EPD_202501", "EPD_202502"]
    write_folders(rows(("EPD_202501", 4, None)), root, f"{scratch}/b")
    _file(root, "EPD_202503", 1, YEAR_MONTH=[5], ADQUSAGE=[0.5])
    _file(root, "TMP_202503", 1, YEAR_MONTH=[6])
    for _ in range(2):
        table = register_folders(spark, root, "plain_folders")
    assert sorted(tuple(r) for r in spark.table(table).select("resource_id", "YEAR_MONTH", "ADQUSAGE").collect()) == [
        ("EPD_202501", 4, None), ("EPD_202502", 3, None), ("EPD_202503", 5, 0.5)]
    spark.sql(f"DROP TABLE {table}")


def test_period_ranges_match_the_text_rule(spark):
    values = [202506, 20256, 2025, 202, 2025061, 20250699, 202507, 202606, -202506, None, 2025060000000000000, 2**63 - 1, 20250]
    df = split_period(spark.createDataFrame([(v,) for v in values], "year_month long"))
    for year, month in ((2025, 6), (2025, None), (9223, None), (2025, 0), (2025, 7)):
        by_text = df.where((F.col("year") == year) & (F.lit(month is None) | (F.col("month") == (month or 0))))
        assert sorted(r[0] for r in df.where(in_period("year_month", year, month)).collect()) == sorted(r[0] for r in by_text.collect())
