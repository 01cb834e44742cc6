"""Check SQL (DuckDB dialect) for the bronze and catalogue audits."""

from rxlake.operators.cleaning_sql import CLEANING_FUNNEL_BY_RESOURCE_SQL
from rxlake.operators.ingest_sql import API_RUN_COVERAGE_SQL
from rxlake.schema import BRONZE_RECORD_COLUMNS

_REC = ", ".join(BRONZE_RECORD_COLUMNS)

OVERLAPPING_FILE_DUPLICATES_SQL = f"""WITH pf AS (
  SELECT resource_id, batch_num, {_REC}, count(*) AS c FROM epd_bronze GROUP BY ALL
),
w AS (SELECT *, count(*) OVER (PARTITION BY resource_id, {_REC}) AS files FROM pf)
SELECT resource_id, batch_num, CAST(sum(c) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN files > 1 THEN c ELSE 0 END) AS BIGINT) AS n_shared,
  CAST(sum(c - 1) AS BIGINT) AS n_within
FROM w GROUP BY resource_id, batch_num
HAVING sum(CASE WHEN files > 1 THEN c ELSE 0 END) > 0"""

STALE_BRONZE_BATCHES_SQL = """WITH f AS (
  SELECT resource_id, batch_num, min(file_written_at) AS written_at, count(*) AS n_rows
  FROM epd_bronze GROUP BY resource_id, batch_num
),
w AS (SELECT *, max(written_at) OVER (PARTITION BY resource_id) AS latest_written_at FROM f)
SELECT resource_id, batch_num, written_at, latest_written_at, CAST(n_rows AS BIGINT) AS n_rows
FROM w WHERE written_at < latest_written_at - INTERVAL 1 HOUR"""

LATE_RECORDS_SQL = """WITH r AS (
  SELECT resource_id, YEAR_MONTH AS year_month,
         CAST(substring(resource_id, 5, 6) AS INTEGER) AS release_period
  FROM epd_bronze WHERE regexp_full_match(resource_id, 'EPD_[0-9]{6}')
)
SELECT resource_id, year_month, release_period, CAST(count(*) AS BIGINT) AS n_rows,
  CAST((release_period // 100) * 12 + release_period % 100
       - ((year_month // 100) * 12 + year_month % 100) AS INTEGER) AS months_late
FROM r WHERE year_month IS NOT NULL AND year_month < release_period
GROUP BY resource_id, year_month, release_period"""

RELEASE_MISSING_COLUMNS_SQL = f"""WITH c AS (
  SELECT resource_id, count(*) AS n_rows,
    {", ".join(f"count({c}) AS {c}" for c in BRONZE_RECORD_COLUMNS)}
  FROM epd_bronze WHERE starts_with(resource_id, 'EPD_') GROUP BY resource_id
)
SELECT resource_id, column_name, CAST(n_rows AS BIGINT) AS n_rows
FROM (UNPIVOT c ON {_REC} INTO NAME column_name VALUE n) WHERE n = 0"""

RESOURCES_TO_FETCH_SQL = """WITH w AS (
  SELECT resource_id, max(file_written_at) AS latest_written_at FROM epd_bronze GROUP BY resource_id
),
c AS (
  SELECT resource_id, year_month, coalesce(last_modified, published_at) AS changed_at
  FROM epd_resources
  WHERE datastore_active AND regexp_full_match(resource_id, 'EPD_[0-9]{6}')
)
SELECT c.resource_id, c.year_month,
  CASE WHEN latest_written_at IS NULL THEN 'missing' ELSE 'modified' END AS reason,
  changed_at, latest_written_at
FROM c LEFT JOIN w ON c.resource_id = w.resource_id
WHERE latest_written_at IS NULL OR changed_at > latest_written_at"""

MONTHLY_RELEASE_ALARMS_SQL = f"""WITH latest AS (
  SELECT resource_id, run_id FROM api_replies GROUP BY resource_id, run_id
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY min(requested_at) DESC, run_id DESC) = 1
),
alarms AS (
  SELECT DISTINCT resource_id, reason AS alarm, CAST(NULL AS BIGINT) AS n FROM ({RESOURCES_TO_FETCH_SQL})
  UNION ALL
  SELECT latest.resource_id, 'incomplete_run', missing FROM latest JOIN ({API_RUN_COVERAGE_SQL}) USING (run_id) WHERE NOT complete
  UNION ALL
  SELECT resource_id, 'stale_files', count(*) FROM ({STALE_BRONZE_BATCHES_SQL}) GROUP BY ALL
  UNION ALL
  SELECT resource_id, 'no_valid_rows', rows_loaded FROM ({CLEANING_FUNNEL_BY_RESOURCE_SQL}) WHERE rows_ready = 0
)
SELECT * FROM alarms WHERE regexp_full_match(resource_id, 'EPD_[0-9]{{6}}')"""
