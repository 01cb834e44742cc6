import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, data_dir
from rxlake.operators import cleaning, ingest
from rxlake.operators import ingest_sql as q
from rxlake.sources import api

SETS = ["sf0.01", "odd"]


def _replies(spark, sf):
    return spark.read.parquet(f"{data_dir(sf)}/api_replies.parquet")


@pytest.mark.parametrize("sf", SETS)
def test_reply_jobs_match_check_sql(spark, sf):
    r = _replies(spark, sf)
    d = data_dir(sf)
    assert_matches_sql(api.api_records(r), d, q.API_PAGES_TO_BRONZE_SQL)
    assert_matches_sql(ingest.api_run_coverage(r), d, q.API_RUN_COVERAGE_SQL)
    assert_matches_sql(ingest.ingest_resume_plan(r), d, q.INGEST_RESUME_PLAN_SQL)
    assert_matches_sql(ingest.api_field_type_drift(r), d, q.API_FIELD_TYPE_DRIFT_SQL)
    assert_matches_sql(ingest.api_request_errors(r), d, q.API_REQUEST_ERRORS_SQL)
    assert_matches_sql(ingest.api_records_to_silver(api.api_records(r)), d,
                       q.API_RECORDS_TO_SILVER_SQL)


def test_decoder_keeps_number_text():
    # Made-up reply body.
    body = ('{"success": true, "result": {"total": 3, "records": ['
            '{"_id": 1, "YEAR_MONTH": 202506, "ITEMS": "5.0", "NIC": 1e-05, "ACTUAL_COST": 5317.0,'
            ' "BNF_CODE": null, "BNF_DESCRIPTION": "caf\\u00e9, \\"x\\" "}]}}')
    page = api.decode_body(body)
    rec = page["records"][0]
    assert page["total"] == 3 and rec["record_id"] == 1
    assert (rec["YEAR_MONTH"], rec["YEAR_MONTH__kind"]) == ("202506", "number")
    assert (rec["ITEMS"], rec["ITEMS__kind"]) == ("5.0", "string")
    assert rec["NIC"] == "1e-05" and rec["ACTUAL_COST"] == "5317.0"
    assert (rec["BNF_CODE"], rec["BNF_CODE__kind"]) == (None, "null")
    assert (rec["PRACTICE_CODE"], rec["PRACTICE_CODE__kind"]) == (None, "absent")
    assert rec["BNF_DESCRIPTION"] == 'café, "x" '
    assert api.decode_body('{"result": {"total": 0}}')["records"] is None
    assert api.decode_body("not json") is None


def _log(spark, pages, total, run=1):
    """A made-up reply log: one probe, then one reply per (offset, ids) page."""
    t0 = dt.datetime(2025, 7, 1)
    rows = [(0, run, "EPD_202506", 0, 1, True, t0, 200,
             json.dumps({"result": {"total": total, "records": [{"_id": 1}]}}))]
    for i, (offset, ids, status) in enumerate(pages, start=1):
        body = json.dumps({"result": {"records": [{"_id": k, "ITEMS": k} for k in ids]}}) \
            if status == 200 else None
        rows.append((i, run, "EPD_202506", offset, 10, None, t0 + dt.timedelta(seconds=i),
                     status, body))
    return spark.createDataFrame(rows, "request_id bigint, run_id bigint, resource_id string,"
                                 " req_offset bigint, req_limit int, include_total boolean,"
                                 " requested_at timestamp, http_status int, body string")


def test_gaps_against_brute_force(spark):
    pages = [(0, [1, 2, 3, 4], 200), (10, [11, 12, 15], 200), (20, [], 200), (30, [25], 500)]
    r = _log(spark, pages, total=25)
    got = sorted((x.first_id, x.last_id) for x in ingest.ingest_resume_plan(r).collect())
    received = {1, 2, 3, 4, 11, 12, 15}
    missing = [k for k in range(1, 26) if k not in received]
    expected, start = [], None
    for k in missing:
        if start is None or k != prev + 1:
            if start is not None:
                expected.append((start, prev))
            start = k
        prev = k
    expected.append((start, prev))
    assert got == expected
    cov = ingest.api_run_coverage(r).first()
    assert (cov.advertised_total, cov.received, cov.missing, cov.first_missing_id, cov.complete,
            cov.failed_requests) == (25, 7, 18, 5, False, 1)


def test_complete_run_has_no_gaps(spark):
    r = _log(spark, [(0, list(range(1, 11)), 200), (10, list(range(11, 16)), 200)], total=15)
    assert ingest.ingest_resume_plan(r).count() == 0
    assert ingest.api_run_coverage(r).first().complete


def test_complete_runs_written_as_text_bronze(spark, scratch):
    complete = _log(spark, [(0, list(range(1, 11)), 200), (10, list(range(11, 16)), 200)],
                    total=15)
    ingest.write_complete_runs(complete, f"{scratch}/bronze")
    stored = spark.read.parquet(f"{scratch}/bronze/EPD_*")
    assert stored.count() == 15 and {r.run_id for r in stored.collect()} == {1}
    assert dict(stored.dtypes)["ITEMS"] == "string" and "record_id" in stored.columns
    short = _log(spark, [(0, [1, 2], 200)], total=15, run=2)
    ingest.write_complete_runs(short, f"{scratch}/bronze")
    assert spark.read.parquet(f"{scratch}/bronze/EPD_*").count() == 15


def test_pages_are_numbered_before_their_records_are_unpacked(spark):
    r = _log(spark, [(10, [11, 12], 200), (0, [1, 2, 3], 200), (20, [], 200), (30, [31], 200)], total=31)
    pages = api.numbered_pages(api.counted_pages(r))
    rows = api.page_records(pages, keep=("batch_num",)).collect()
    assert {x.record_id: x.batch_num for x in rows} == {1: 1, 2: 1, 3: 1, 11: 2, 12: 2, 31: 4}


def test_unreadable_values_are_not_stored_as_missing(spark):
    # Made-up values; each differs from a valid record in one field.
    good = {"YEAR_MONTH": "202506", "ITEMS": "5", "NIC": "1.5", "ACTUAL_COST": "2"}
    odd = [{"NIC": "n/a"}, {"ACTUAL_COST": "n/a"}, {"NIC": "-1e-07"}, {"NIC": "-1e-30"}, {"NIC": "1e30"},
           {"ITEMS": "1.0000001"}, {"ITEMS": "5\n"}, {"NIC": "5\n"}, {"YEAR_MONTH": "n/a"}]
    rows = [{**good, **o, "record_id": i, "run_id": 1, "resource_id": "EPD_202506"}
            for i, o in enumerate([{}, {"NIC": None}, *odd])]
    fields = [f for f in api.API_FIELDS if f not in good]
    df = spark.createDataFrame(rows, "record_id long, run_id long, resource_id string, YEAR_MONTH string,"
                               " ITEMS string, NIC string, ACTUAL_COST string").selectExpr(
        "*", *[f"string(record_id) AS {f}" for f in fields])
    rejects = cleaning.bronze_rejects(ingest.typed_fields(df).drop("record_id", "run_id"))
    assert sorted(r.bnf_code for r in rejects.collect()) == sorted(str(i + 2) for i in range(len(odd)))
    for silver in (ingest.api_records_to_silver(df),
                   cleaning.bronze_to_silver(ingest.typed_fields(df).drop("record_id", "run_id"))):
        assert sorted((r.bnf_code, r.items, float(r.nic)) for r in silver.collect()) == [("0", 5, 1.5), ("1", 5, 0.0)]


def test_gap_pairing_across_blocks(spark):
    # Gap boundaries of two made-up runs, paired with a tiny block size.
    starts = spark.createDataFrame([(1, 3, 0), (1, 9, 0), (1, 40, 0), (2, 1, 0)],
                                   "run_id bigint, pos bigint, _kind int")
    ends = spark.createDataFrame([(1, 4, 1), (1, 31, 1), (1, 40, 1), (2, 25, 1)],
                                 "run_id bigint, pos bigint, _kind int")
    got = sorted(tuple(r) for r in ingest.pair_bounds(starts, ends, block=5).collect())
    assert got == [(1, 3, 4), (1, 9, 31), (1, 40, 40), (2, 1, 25)]


@pytest.mark.parametrize("decode", [api.decode_page, api.decode_open_page])
def test_replies_are_decoded_in_small_parts(decode):
    # Made-up replies: long ones, one without a body and one that is no JSON.
    def body(i):
        return json.dumps({"result": {"total": i, "records": [{"_id": i, "BNF_CODE": "x" * 400_000}]}})

    bodies = [body(i) for i in range(8)] + [None, "no JSON"]
    parts = list(decode.func(iter([pd.Series(bodies, dtype=object)])))
    assert max(len(part) for part in parts) <= 4
    records = [found for part in parts for found in part["records"]]
    assert [found and found[0]["record_id"] for found in records] == [*range(8), None, None]


@pytest.mark.parametrize("decode", [api.decode_page, api.decode_open_page])
def test_replies_are_decoded_once(spark, decode):
    pages = api.counted_pages(api.with_pages(_log(spark, [(0, [1, 2], 200)], total=2), decode))
    plan = pages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f"{decode.func.__name__}(") == 1


def test_workers_get_few_long_replies_at_once(spark):
    @F.pandas_udf("records long")
    def together(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"records": [len(bodies)] * len(bodies)})

    # Made-up bodies of 100,000 characters.
    replies = _log(spark, [(0, [1], 200)], total=1).where("not include_total or include_total is null")
    many = replies.limit(1).crossJoin(spark.range(400).coalesce(1)).withColumn("body", F.repeat(F.lit("x"), 100_000))
    most = api.with_pages(many, together).agg(F.max("page.records")).first()[0]
    assert 0 < most <= 100
