"""Check SQL (DuckDB dialect) for the cleaning, used to test the Spark jobs.

Each constant is a complete query over a view named ``epd_bronze``. The
silver rows are spelled out once as a chain of CTEs and reused by the other
statements. The run time stamp is the fixed value the tests pass as ``at``.
"""

# Fixed run time the tests stamp on silver and gold rows.
TEST_RUN_AT = "2025-07-01 06:00:00"

_RECORD = """
    YEAR_MONTH AS year_month, REGIONAL_OFFICE_NAME AS regional_office_name,
    REGIONAL_OFFICE_CODE AS regional_office_code, PRACTICE_NAME AS practice_name,
    PRACTICE_CODE AS practice_code, POSTCODE AS postcode, BNF_CODE AS bnf_code,
    BNF_DESCRIPTION AS bnf_description, ITEMS AS items, QUANTITY AS quantity,
    TOTAL_QUANTITY AS total_quantity, ADQUSAGE AS adqusage, NIC AS nic,
    ACTUAL_COST AS actual_cost"""

_COLS = """year_month, regional_office_name, regional_office_code, practice_name,
    practice_code, postcode, bnf_code, bnf_description, items, quantity,
    total_quantity, adqusage, nic, actual_cost"""

# Distinct records with copies and the first rule that removes them.
CLASSIFIED_CTE = f"""
bronze_rows AS (
  SELECT resource_id, {_RECORD}
  FROM epd_bronze WHERE starts_with(resource_id, 'EPD_')
),
distinct_records AS (
  SELECT {_COLS}, count(*) AS copies FROM bronze_rows GROUP BY ALL
),
filled AS (
  SELECT *,
    coalesce(items, 0) AS f_items,
    CASE WHEN nic IS NULL OR isnan(nic) THEN 0.0 ELSE nic END AS f_nic,
    CASE WHEN actual_cost IS NULL OR isnan(actual_cost) THEN 0.0 ELSE actual_cost END AS f_cost
  FROM distinct_records
),
classified AS (
  SELECT *,
    CASE WHEN year_month IS NULL OR bnf_code IS NULL OR bnf_description IS NULL THEN 'null_key'
         WHEN f_items > 0 AND f_nic >= 0 AND f_nic < 1e12 AND f_cost >= 0 AND f_cost < 1e12
           THEN 'ready'
         ELSE 'invalid' END AS fate
  FROM filled
)"""

SILVER_CTE = CLASSIFIED_CTE + f""",
silver AS (
  SELECT year_month, regional_office_name, regional_office_code, practice_name,
    practice_code, postcode, bnf_code, bnf_description, f_items AS items, quantity,
    total_quantity, adqusage,
    CAST(f_nic AS DECIMAL(18,6)) AS nic, CAST(f_cost AS DECIMAL(18,6)) AS actual_cost,
    TIMESTAMP '{TEST_RUN_AT}' AS silver_processed_at, 'prescribing_api' AS source,
    TRY_CAST(substring(CAST(year_month AS VARCHAR), 1, 4) AS INTEGER) AS year,
    TRY_CAST(substring(CAST(year_month AS VARCHAR), 5, 2) AS INTEGER) AS month
  FROM classified WHERE fate = 'ready'
)"""

SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

CLEANING_FUNNEL_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates_removed,
       CAST(count(*) FILTER (WHERE fate = 'null_key') AS BIGINT) AS null_key_removed,
       CAST(count(*) FILTER (WHERE fate = 'invalid') AS BIGINT) AS invalid_removed,
       CAST(count(*) FILTER (WHERE fate = 'ready') AS BIGINT) AS rows_ready
FROM classified"""

CLEANING_FUNNEL_BY_RESOURCE_SQL = f"""WITH bronze_rows AS (
  SELECT resource_id, {_RECORD}
  FROM epd_bronze WHERE starts_with(resource_id, 'EPD_')
),
distinct_records AS (
  SELECT resource_id, {_COLS}, count(*) AS copies FROM bronze_rows GROUP BY ALL
),
classified AS (
  SELECT resource_id, copies,
    CASE WHEN year_month IS NULL OR bnf_code IS NULL OR bnf_description IS NULL THEN 'null_key'
         WHEN coalesce(items, 0) > 0
          AND (CASE WHEN nic IS NULL OR isnan(nic) THEN 0.0 ELSE nic END) >= 0
          AND (CASE WHEN nic IS NULL OR isnan(nic) THEN 0.0 ELSE nic END) < 1e12
          AND (CASE WHEN actual_cost IS NULL OR isnan(actual_cost) THEN 0.0 ELSE actual_cost END) >= 0
          AND (CASE WHEN actual_cost IS NULL OR isnan(actual_cost) THEN 0.0 ELSE actual_cost END) < 1e12
           THEN 'ready'
         ELSE 'invalid' END AS fate
  FROM distinct_records
)
SELECT resource_id,
       CAST(sum(copies) AS BIGINT) AS rows_loaded,
       CAST(sum(copies - 1) AS BIGINT) AS duplicates_removed,
       CAST(count(*) FILTER (WHERE fate = 'null_key') AS BIGINT) AS null_key_removed,
       CAST(count(*) FILTER (WHERE fate = 'invalid') AS BIGINT) AS invalid_removed,
       CAST(count(*) FILTER (WHERE fate = 'ready') AS BIGINT) AS rows_ready
FROM classified GROUP BY resource_id"""

BRONZE_REJECTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT {_COLS}, 'duplicate' AS reason, CAST(copies - 1 AS BIGINT) AS n_rows
FROM classified WHERE copies > 1
UNION ALL
SELECT {_COLS}, fate AS reason, CAST(1 AS BIGINT) AS n_rows
FROM classified WHERE fate <> 'ready'"""

# Columns of the registered bronze records, with Spark SQL type names.
REGISTER_BRONZE_TABLE_SQL = """SELECT column_name,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
    WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE epd_bronze)
WHERE column_name NOT IN ('resource_id', 'batch_num', 'file_written_at')"""
