"""Releases from CSV files, and alarms about releases. All records are made up for the tests."""

import os

import pytest

from compare import assert_same_rows, data_dir, duck, rows_of_spark
from rxlake.operators.audits_sql import MONTHLY_RELEASE_ALARMS_SQL
from rxlake.plans import jobs


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_alarms_equal_those_of_the_sql(spark, sf):
    found = rows_of_spark(jobs.monthly_release_alarms(spark, data_dir(sf)))
    assert found
    assert_same_rows(found, duck(data_dir(sf)).execute(MONTHLY_RELEASE_ALARMS_SQL).fetchall())
