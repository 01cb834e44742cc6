"""Hand-made bronze rows covering the cleaning and reporting edge cases.

All names, codes and amounts are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("resource_id", T.StringType()),
    T.StructField("batch_num", T.IntegerType()),
    T.StructField("file_written_at", T.TimestampType()),
    T.StructField("YEAR_MONTH", T.LongType()),
    T.StructField("REGIONAL_OFFICE_NAME", T.StringType()),
    T.StructField("PRACTICE_CODE", T.StringType()),
    T.StructField("PRACTICE_NAME", T.StringType()),
    T.StructField("BNF_CODE", T.StringType()),
    T.StructField("BNF_DESCRIPTION", T.StringType()),
    T.StructField("ITEMS", T.LongType()),
    T.StructField("NIC", T.DoubleType()),
    T.StructField("ACTUAL_COST", T.DoubleType()),
])

_AT = dt.datetime(2025, 7, 2)
NAN = float("nan")

# (period, region, practice code, practice name, drug code, description, items, nic, cost)
ROWS = [
    (202506, "North", "P1", "Alder", "RX1", "Drug A", 1, 1.10, 1.00),
    (202506, "North", "P1", "Alder", "RX1", "Drug A", 1, 1.10, 1.00),
    (202506, "North", "P1", "Alder", "RX2", "Drug A", 1, 1.20, 1.01),
    (202506, "North", "P2", "Birch", "RX1", "Drug A", 3, None, 6.00),
    (202506, "North", "P2", "Birch", "RX1", "Drug A", 3, 0.0, 6.00),
    (202506, "South", "P3", "Cedar", "RX3", "Drug B", 4, 8.00, NAN),
    (202506, "South", "P3", "Cedar East", "RX3", "Drug B", 2, 22.00, 20.00),
    (202506, None, None, None, "RX3", "Drug B", 1, 5.00, 5.00),
    (202505, "North", "P1", "Alder", "RX1", "Drug A", 10, 33.00, 30.00),
    (202406, "North", "P1", "Alder", "RX1", "Drug A", 1, 9.00, 9.00),
    (None, "North", "P1", "Alder", "RX1", "Drug A", 1, 1.00, 1.00),
    (202506, "North", "P1", "Alder", None, "Drug A", 1, 1.00, 1.00),
    (202506, "North", "P1", "Alder", "RX1", None, 0, 1.00, 1.00),
    (202506, "North", "P1", "Alder", "RX1", "Drug A", None, 1.00, 1.00),
    (202506, "North", "P1", "Alder", "RX1", "Drug A", 0, 1.00, 1.00),
    (202506, "North", "P1", "Alder", "RX1", "Drug A", 1, -0.01, 1.00),
    (202506, "North", "P1", "Alder", "RX1", "Drug A", 1, 1.00, -0.0000001),
]


def bronze(spark):
    rows = [("EPD_202506", 1, _AT, *r) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA)
