"""Check SQL (DuckDB dialect) for the final state of the streaming jobs.

After every file has been consumed, each streaming result equals a batch
query over the whole table; these are those batch queries.
"""

from rxlake.operators.cleaning_sql import SILVER_CTE
from rxlake.operators.ingest_sql import API_PAGES_TO_BRONZE_SQL
from rxlake.schema import BRONZE_RECORD_COLUMNS

INCREMENTAL_REFRESH_SQL = f"""WITH {SILVER_CTE}
SELECT year, month, CAST(count(*) AS BIGINT) AS silver_rows, CAST(sum(items) AS BIGINT) AS total_items,
  CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost
FROM silver GROUP BY year, month"""

STREAM_REGIONAL_TOTALS_SQL = f"""WITH {SILVER_CTE}
SELECT regional_office_name, year, month, CAST(sum(items) AS BIGINT) AS total_items,
  CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost
FROM silver GROUP BY regional_office_name, year, month"""

_LOWER = ", ".join(f"{c} AS {c.lower()}" for c in BRONZE_RECORD_COLUMNS)

STREAM_BRONZE_QUARANTINE_SQL = f"""WITH r AS (
  SELECT resource_id, batch_num, {_LOWER} FROM epd_bronze WHERE starts_with(resource_id, 'EPD_')
),
f AS (
  SELECT *,
    CASE WHEN year_month IS NULL OR bnf_code IS NULL OR bnf_description IS NULL THEN 'null_key'
      WHEN coalesce(items, 0) > 0
        AND (CASE WHEN nic IS NULL OR isnan(nic) THEN 0.0 ELSE nic END) >= 0
        AND (CASE WHEN nic IS NULL OR isnan(nic) THEN 0.0 ELSE nic END) < 1e12
        AND (CASE WHEN actual_cost IS NULL OR isnan(actual_cost) THEN 0.0 ELSE actual_cost END) >= 0
        AND (CASE WHEN actual_cost IS NULL OR isnan(actual_cost) THEN 0.0 ELSE actual_cost END) < 1e12
      THEN 'ready' ELSE 'invalid' END AS reason
  FROM r
)
SELECT * FROM f WHERE reason <> 'ready'"""

STREAM_RESOURCE_ARRIVAL_MONITOR_SQL = """SELECT resource_id, CAST(count(DISTINCT batch_num) AS BIGINT) AS n_files,
  CAST(count(*) AS BIGINT) AS n_rows, min(file_written_at) AS first_written_at,
  max(file_written_at) AS last_written_at
FROM epd_bronze GROUP BY resource_id"""

STREAM_API_INGEST_SQL = API_PAGES_TO_BRONZE_SQL
