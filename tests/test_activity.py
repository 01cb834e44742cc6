"""Practices active in spans of months and practices that stay high, against plain Python."""

from collections import defaultdict
from fractions import Fraction

import pytest

from compare import data_dir
from rxlake.operators import activity, cleaning

SILVER = "practice_code string, regional_office_name string, bnf_code string, items long, year int, month int"


def silver_rows(spark, sf):
    table = spark.read.parquet(f"{data_dir(sf)}/epd_bronze.parquet")
    return cleaning.bronze_to_silver(table).select("practice_code", "regional_office_name", "bnf_code", "items", "year", "month")


def usable(rows):
    return [(*r[:4], r[4] * 12 + r[5] - 1) for r in rows if r[0] is not None and r[4] is not None and r[5] in range(1, 13)]


def year_month(at):
    return at // 12 * 100 + at % 12 + 1


def plain_counts(rows, lengths):
    rows = usable(rows)
    last, found = max(r[4] for r in rows), defaultdict(set)
    for code, region, drug, _, at in rows:
        for key in (("all", None), ("region", region), ("drug", drug)):
            for n in lengths:
                for end in range(at, min(at + n - 1, last) + 1):
                    found[*key, year_month(end), n].add(code)
    return {key: len(codes) for key, codes in found.items()}


def plain_stretches(rows):
    items, total = defaultdict(int), defaultdict(int)
    for code, _, drug, n, at in usable(rows):
        items[at, drug[:2], code] += n
        total[at, code] += n
    shares, practices, high = defaultdict(dict), defaultdict(set), defaultdict(dict)
    for (at, chapter, code), n in items.items():
        shares[at, chapter][code] = Fraction(n, total[at, code])
        practices[at].add(code)
    for (at, chapter), of in shares.items():
        ordered = sorted(of.values(), reverse=True)
        for code, share in of.items():
            if 10 * ordered.index(share) < len(practices[at]):
                high[code, chapter][at] = share
    found = set()
    for (code, chapter), months in high.items():
        for first in (at for at in months if at - 1 not in months):
            last = first
            while last + 1 in months:
                last += 1
            if last - first >= 2:
                most = max(months[at] for at in range(first, last + 1))
                found.add((code, chapter, year_month(first), year_month(last), last - first + 1, float(most)))
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_match_plain_versions(spark, sf, scratch):
    silver = silver_rows(spark, sf)
    rows = [tuple(r) for r in silver.collect()]
    activity.monthly_practices(silver).write.parquet(f"{scratch}/monthly")
    monthly = spark.read.parquet(f"{scratch}/monthly")
    for lengths in ((1, 3, 12), (2,)):
        found = {tuple(r)[:4]: r[4] for r in activity.practices_in_period(monthly, lengths).collect()}
        assert found == plain_counts(rows, lengths)
    assert {tuple(r) for r in activity.persistent_high_prescribers(silver).collect()} == plain_stretches(rows)


def test_counts_over_a_gap_and_a_year_end(spark):
    # Made up: P1 has two regions, P2 pauses, and rows without a code or a calendar month don't count.
    df = spark.createDataFrame([
        ("P1", "N", "D1", 1, 2024, 12), ("P1", None, "D1", 1, 2024, 12), ("P2", "N", "D1", 1, 2024, 12),
        ("P3", "N", "D2", 1, 2025, 2), (None, "N", "D1", 1, 2025, 1), ("P4", "N", "D1", 1, 2025, 13)], SILVER)
    found = {tuple(r) for r in activity.practices_in_period(activity.monthly_practices(df), [1, 2]).collect()}
    assert found == {
        ("all", None, 202412, 1, 2), ("all", None, 202502, 1, 1), ("all", None, 202412, 2, 2), ("all", None, 202501, 2, 2),
        ("all", None, 202502, 2, 1), ("region", "N", 202412, 1, 2), ("region", "N", 202502, 1, 1), ("region", "N", 202412, 2, 2),
        ("region", "N", 202501, 2, 2), ("region", "N", 202502, 2, 1), ("region", None, 202412, 1, 1),
        ("region", None, 202412, 2, 1), ("region", None, 202501, 2, 1), ("drug", "D1", 202412, 1, 2), ("drug", "D1", 202412, 2, 2),
        ("drug", "D1", 202501, 2, 2), ("drug", "D2", 202502, 1, 1), ("drug", "D2", 202502, 2, 1)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SILVER)
    assert activity.practices_in_period(activity.monthly_practices(empty)).count() == 0
    assert activity.persistent_high_prescribers(empty).count() == 0
