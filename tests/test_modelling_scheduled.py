import datetime as dt
import json
import math

import numpy as np
from pyspark.sql import functions as F
from rxlake.plans.refresh import Layout
from rxlake.plans.scheduled import monthly_scheduled_run
from rxlake.sources.bronze import write_layout


def test_scheduled_run_ingests_complete_releases(spark, scratch):
    # A made-up catalogue, bronze and reply log.
    t0 = dt.datetime(2025, 6, 1)
    resources = spark.createDataFrame(
        [("EPD_202505", "May", 202505, "CSV", True, t0, None),
         ("EPD_202506", "June", 202506, "CSV", True, t0 + dt.timedelta(days=30), None)],
        "resource_id string, title string, year_month int, format string,"
        " datastore_active boolean, published_at timestamp, last_modified timestamp")
    bronze = spark.createDataFrame(
        [("EPD_202505", 1, t0 + dt.timedelta(days=1), 202505, "RX1", "Drug A", 2, 1.0, 1.0)],
        "resource_id string, batch_num int, file_written_at timestamp, YEAR_MONTH bigint,"
        " BNF_CODE string, BNF_DESCRIPTION string, ITEMS bigint, NIC double, ACTUAL_COST double")
    layout = Layout(scratch)
    write_layout(bronze, layout.bronze)
    recs = [{"_id": i, "YEAR_MONTH": "202506", "BNF_CODE": "RX2", "BNF_DESCRIPTION": "Drug B",
             "ITEMS": i, "NIC": "2.5", "ACTUAL_COST": 2.25} for i in (1, 2)]
    probe = json.dumps({"result": {"total": 2, "records": recs[:1]}})
    page = json.dumps({"result": {"total": 2, "records": recs}})
    replies = spark.createDataFrame(
        [(1, 7, "EPD_202506", 0, 1, True, t0 + dt.timedelta(days=40), 200, probe),
         (2, 7, "EPD_202506", 0, 10, None, t0 + dt.timedelta(days=40, seconds=1), 200, page)],
        "request_id bigint, run_id bigint, resource_id string, req_offset bigint, req_limit int,"
        " include_total boolean, requested_at timestamp, http_status int, body string")
    plan = monthly_scheduled_run(spark, resources, replies, layout)
    got = {r.resource_id: (r.reason, r.ingested) for r in plan.collect()}
    assert got == {"EPD_202506": ("missing", True)}
    silver = spark.table("silver")
    assert silver.count() == 3
    june = silver.where("year = 2025 AND month = 6").agg(F.sum("items"), F.sum("actual_cost"))
    assert tuple(june.first()) == (3, __import__("decimal").Decimal("4.500000"))
