import json
import sys

import pytest
from pyspark import cloudpickle

from rxlake.operators import ingest
from rxlake.sources.bronze import scan_layout
from rxlake.sources.paged_api import PagedRecordsSource, paged_api_scan

# Workers can't import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileTransport:
    """Answers requests from ``<folder>/<resource_id>.jsonl``, at most ``max_rows`` records a reply."""

    def __init__(self, options):
        self.folder, self.max_rows = options["base_url"], int(options.get("max_rows", 10**9))

    def get(self, params):
        with open(f"{self.folder}/{params['resource_id']}.jsonl", encoding="utf-8") as f:
            lines = f.read().splitlines()
        offset, limit = int(params.get("offset", 0)), min(int(params["limit"]), self.max_rows)
        total = f'"total": {len(lines)}, ' if params.get("include_total") else ""
        return f'{{"result": {{{total}"records": [{", ".join(lines[offset:offset + limit])}]}}}}'


class FileSource(PagedRecordsSource):
    transport = FileTransport

    @classmethod
    def name(cls):
        return "paged_records_in_files"


def _scan(spark, folder, **options):
    return paged_api_scan(spark, folder, "EPD_202506", source=FileSource, **options)


def _release(folder, n=25, items=lambda i: i, **more):
    # A made-up release of n records, one JSON object per line.
    with open(f"{folder}/EPD_202506.jsonl", "w", encoding="utf-8") as f:
        for i in range(1, n + 1):
            rec = {"_id": i, "YEAR_MONTH": 202506, "BNF_CODE": f"RX{i}", "NIC": 1.5, **more}
            if items(i) is not None:
                rec["ITEMS"] = items(i)
            f.write(json.dumps(rec) + "\n")


def test_one_partition_per_page(spark, scratch):
    _release(scratch)
    df = _scan(spark, scratch, page_size=10)
    sizes = df.rdd.glom().map(len).collect()
    assert sizes == [10, 10, 5]
    rows = df.collect()
    assert sorted(r.record_id for r in rows) == list(range(1, 26))
    assert {r.YEAR_MONTH for r in rows} == {"202506"} and {r.NIC for r in rows} == {"1.5"}


def test_empty_release_has_the_columns(spark, scratch):
    _release(scratch, n=0)
    df = _scan(spark, scratch, page_size=10, columns="ITEMS,NIC")
    assert df.columns == ["record_id", "ITEMS", "NIC"] and df.count() == 0


def test_short_replies_still_fill_each_page(spark, scratch):
    _release(scratch)
    df = _scan(spark, scratch, page_size=10, max_rows=4)
    assert df.count() == 25 and df.select("record_id").distinct().count() == 25


def test_missing_records_fail_the_read(spark, scratch):
    _release(scratch)
    planned = _scan(spark, scratch, page_size=10).rdd
    # The release shrinks after planning, so the last page comes back empty.
    _release(scratch, n=20)
    with pytest.raises(Exception, match="empty page"):
        planned.collect()


def test_mixed_item_types_read_as_text(spark, scratch):
    _release(scratch, n=6, items=lambda i: i if i % 3 else None)
    rows = _scan(spark, scratch, page_size=4).collect()
    assert {r.record_id: r.ITEMS for r in rows} == {1: "1", 2: "2", 3: None, 4: "4", 5: "5",
                                                    6: None}


def test_fetched_release_keeps_all_fields(spark, scratch):
    _release(scratch, POSTCODE="AB1 2CD", QUANTITY=28, NOTE="new field")
    ingest.fetch_release(spark, scratch, "EPD_202506", f"{scratch}/bronze", source=FileSource, page_size=10)
    rows = scan_layout(spark, f"{scratch}/bronze").collect()
    assert len(rows) == 25 and {r.batch_num for r in rows} == {1, 2, 3}
    assert {(r.resource_id, r.YEAR_MONTH, r.POSTCODE, r.QUANTITY, r.NIC, r.NOTE) for r in rows} == {
        ("EPD_202506", 202506, "AB1 2CD", 28.0, 1.5, "new field")}
    assert sorted(r.ITEMS for r in rows) == list(range(1, 26))
