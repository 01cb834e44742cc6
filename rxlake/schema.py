"""Column names, types and constants shared by every layer.

Bronze keeps the feed's upper-case spelling; silver and gold use the
normalised lower-case names. A bronze record has no id: its identity is
all of its record columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The record columns of a bronze file, in feed order and feed spelling.
BRONZE_RECORD_COLUMNS = (
    "YEAR_MONTH",
    "REGIONAL_OFFICE_NAME",
    "REGIONAL_OFFICE_CODE",
    "PRACTICE_NAME",
    "PRACTICE_CODE",
    "POSTCODE",
    "BNF_CODE",
    "BNF_DESCRIPTION",
    "ITEMS",
    "QUANTITY",
    "TOTAL_QUANTITY",
    "ADQUSAGE",
    "NIC",
    "ACTUAL_COST",
)

# Columns that describe the bronze file a record came from, not the record.
FILE_COLUMNS = ("resource_id", "batch_num", "file_written_at")

# Bronze types of the record columns.
BRONZE_TYPES = {
    "YEAR_MONTH": T.LongType(),
    "REGIONAL_OFFICE_NAME": T.StringType(),
    "REGIONAL_OFFICE_CODE": T.StringType(),
    "PRACTICE_NAME": T.StringType(),
    "PRACTICE_CODE": T.StringType(),
    "POSTCODE": T.StringType(),
    "BNF_CODE": T.StringType(),
    "BNF_DESCRIPTION": T.StringType(),
    "ITEMS": T.LongType(),
    "QUANTITY": T.DoubleType(),
    "TOTAL_QUANTITY": T.DoubleType(),
    "ADQUSAGE": T.DoubleType(),
    "NIC": T.DoubleType(),
    "ACTUAL_COST": T.DoubleType(),
}

RECORD_COLUMNS = tuple(c.lower() for c in BRONZE_RECORD_COLUMNS)

# Rows missing any of these are dropped by the cleaning.
KEY_COLUMNS = ("year_month", "bnf_code", "bnf_description")
# Measures whose NULL or NaN becomes 0 before validation.
MEASURE_COLUMNS = ("items", "nic", "actual_cost")

# The nine fields a record of the paged record API carries.
API_FIELDS = (
    "YEAR_MONTH",
    "REGIONAL_OFFICE_NAME",
    "PRACTICE_NAME",
    "PRACTICE_CODE",
    "BNF_CODE",
    "BNF_DESCRIPTION",
    "ITEMS",
    "NIC",
    "ACTUAL_COST",
)
API_NUMERIC_FIELDS = ("YEAR_MONTH", "ITEMS", "NIC", "ACTUAL_COST")

# Money is exact: six decimals per line, 28 digits for sums.
MONEY = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(28, 6)
RATIO = T.DecimalType(25, 2)
# A cost at or above this bound does not fit MONEY and is invalid.
MONEY_LIMIT = 10**12

# Label stamped on every silver row.
SOURCE_LABEL = "prescribing_api"
# Release directories that hold monthly record files.
RELEASE_PREFIX = "EPD_"

SILVER_COLUMNS = RECORD_COLUMNS + ("silver_processed_at", "source", "year", "month")
PERIOD = ("year", "month")

GOLD_TABLES = ("practice_summary", "drug_summary", "regional_trend")
