"""Corrections between two fetches of a release, on a made-up reply log."""

import datetime as dt
import json
from decimal import Decimal

from rxlake.operators.corrections import release_corrections

LOG = ("request_id bigint, run_id bigint, resource_id string, req_offset bigint, req_limit int, include_total boolean, "
       "requested_at timestamp, http_status int, body string")


def run(number, release, day, records, total=None):
    """Replies of one run: a probe for the total, then pages of two records."""
    fields = ("PRACTICE_CODE", "BNF_CODE", "ITEMS", "ACTUAL_COST")
    sent = [{"_id": i, "YEAR_MONTH": 202506, "BNF_DESCRIPTION": "d", "NIC": 1, **dict(zip(fields, r))} for i, r in enumerate(records, 1)]
    at = dt.datetime(2025, 7, day)
    rows = [(number * 100, number, release, 0, 1, True, at, 200, json.dumps({"result": {"total": total or len(sent), "records": sent[:1]}}))]
    return rows + [(number * 100 + i + 1, number, release, i, 2, None, at + dt.timedelta(seconds=i + 1), 200,
                    json.dumps({"result": {"records": sent[i:i + 2]}})) for i in range(0, len(sent), 2)]


def test_last_two_complete_runs_are_compared(spark):
    before = [("P1", "D1", 1, 2.5), ("P1", "D1", 2, 1), ("P2", "D1", 4, 4), (None, "D2", 1, 1), ("P3", "D3", 5, 5)]
    after = [("P3", "D3", "5.0", "5"), ("P1", "D1", 3, 3.5), ("P2", "D1", 4, 4.25), ("P4", "D1", 7, 7), (None, "D2", 0, 1)]
    log = [*run(9, "EPD_202506", 1, [("P9", "D9", 9, 9)]), *run(2, "EPD_202506", 2, before), *run(1, "EPD_202506", 3, after),
           *run(5, "EPD_202506", 4, [("P1", "D1", 50, 50)], total=3),  # incomplete
           *run(6, "EPD_202505", 1, before)]  # fetched once
    assert {tuple(r) for r in release_corrections(spark.createDataFrame(log, LOG)).collect()} == {
        ("EPD_202506", 202506, "P2", "D1", "changed", 4, 4, Decimal(4), Decimal("4.25")),
        ("EPD_202506", 202506, "P4", "D1", "added", 0, 7, Decimal(0), Decimal(7)),
        ("EPD_202506", 202506, None, "D2", "removed", 1, 0, Decimal(1), Decimal(0))}
