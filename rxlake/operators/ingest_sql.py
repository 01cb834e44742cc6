"""Check SQL (DuckDB dialect) for the reply-log jobs.

Missing ids are found by brute force here (every id ``1..total`` against
the received ones), an independent check of the gap logic the Spark jobs
use.
"""

from rxlake.functions.values import DECIMAL_TEXT
from rxlake.schema import API_FIELDS, API_NUMERIC_FIELDS

_PAGES = """pages AS (
  SELECT request_id, run_id, resource_id, req_offset, requested_at,
    json_extract(body, '$.result.records') AS recs
  FROM api_replies
  WHERE coalesce(NOT include_total, true) AND http_status = 200
    AND json_valid(body) AND json_type(body, '$.result.records') = 'ARRAY'
)"""

_LATEST = """latest AS (
  SELECT * FROM pages QUALIFY row_number() OVER (
    PARTITION BY run_id, req_offset ORDER BY requested_at DESC, request_id DESC) = 1
)"""

_FIELDS = ",\n  ".join(f"json_extract_string(rec, '$.{f}') AS {f}" for f in API_FIELDS)

API_PAGES_TO_BRONZE_SQL = f"""WITH {_PAGES}, {_LATEST},
r AS (SELECT run_id, resource_id, unnest(json_extract(recs, '$[*]')) AS rec FROM latest)
SELECT run_id, resource_id, CAST(json_extract(rec, '$._id') AS BIGINT) AS record_id,
  {_FIELDS}
FROM r"""

_RECEIVED = """received AS (
  SELECT DISTINCT run_id, CAST(json_extract(rec, '$._id') AS BIGINT) AS id
  FROM (SELECT run_id, unnest(json_extract(recs, '$[*]')) AS rec FROM pages)
),
totals AS (
  SELECT run_id, CAST(json_extract(body, '$.result.total') AS BIGINT) AS advertised_total
  FROM api_replies WHERE include_total AND http_status = 200
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC, request_id DESC) = 1
),
expected AS (
  SELECT run_id, unnest(generate_series(1, advertised_total)) AS id FROM totals
  WHERE advertised_total >= 1
),
missing_ids AS (SELECT e.run_id, e.id FROM expected e ANTI JOIN received r
  ON e.run_id = r.run_id AND e.id = r.id),
runs AS (SELECT run_id, min(resource_id) AS resource_id FROM api_replies GROUP BY run_id)"""

API_RUN_COVERAGE_SQL = f"""WITH {_PAGES}, {_RECEIVED}
SELECT runs.run_id, runs.resource_id, totals.advertised_total,
  CAST((SELECT count(*) FROM received WHERE received.run_id = runs.run_id AND id IS NOT NULL)
    AS BIGINT) AS received,
  CASE WHEN totals.advertised_total IS NOT NULL THEN CAST((SELECT count(*) FROM missing_ids m
    WHERE m.run_id = runs.run_id) AS BIGINT) END AS missing,
  (SELECT min(id) FROM missing_ids m WHERE m.run_id = runs.run_id) AS first_missing_id,
  coalesce(totals.advertised_total IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM missing_ids m WHERE m.run_id = runs.run_id), false) AS complete,
  CAST((SELECT count(*) FROM api_replies a WHERE a.run_id = runs.run_id
    AND (a.http_status IS NULL OR a.http_status <> 200)) AS BIGINT) AS failed_requests
FROM runs LEFT JOIN totals ON runs.run_id = totals.run_id"""

INGEST_RESUME_PLAN_SQL = f"""WITH {_PAGES}, {_RECEIVED},
islands AS (SELECT run_id, id, id - row_number() OVER (PARTITION BY run_id ORDER BY id) AS g
  FROM missing_ids)
SELECT i.run_id, runs.resource_id, min(id) AS first_id, max(id) AS last_id,
  CAST(max(id) - min(id) + 1 AS BIGINT) AS n_records
FROM islands i JOIN runs ON i.run_id = runs.run_id GROUP BY i.run_id, runs.resource_id, g"""

_KIND = """CASE json_type(rec, '$.{f}') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
      WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
      WHEN 'HUGEINT' THEN 'number' ELSE CASE WHEN json_type(rec, '$.{f}') IS NULL THEN 'absent'
      ELSE 'string' END END"""

API_FIELD_TYPE_DRIFT_SQL = f"""WITH {_PAGES}, {_LATEST},
r AS (SELECT run_id, unnest(json_extract(recs, '$[*]')) AS rec FROM latest),
v AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT run_id, '{f}' AS field, " + _KIND.format(f=f) + f" AS kind, "
    f"json_extract_string(rec, '$.{f}') AS val, {str(f in API_NUMERIC_FIELDS).lower()} AS numeric FROM r"
    for f in API_FIELDS) + f"""
)
SELECT run_id, field,
  CAST(count(*) FILTER (WHERE kind = 'number') AS BIGINT) AS n_number,
  CAST(count(*) FILTER (WHERE kind = 'string') AS BIGINT) AS n_string,
  CAST(count(*) FILTER (WHERE kind = 'null') AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE kind = 'absent') AS BIGINT) AS n_absent,
  CAST(count(*) FILTER (WHERE kind = 'string' AND numeric
    AND NOT regexp_full_match(val, '{DECIMAL_TEXT}')) AS BIGINT) AS n_unparsable_number
FROM v GROUP BY run_id, field"""

API_REQUEST_ERRORS_SQL = """WITH rep AS (
  SELECT run_id, count(*) AS n FROM (
    SELECT run_id, req_offset FROM api_replies WHERE coalesce(NOT include_total, true)
    GROUP BY run_id, req_offset HAVING count(*) > 1) GROUP BY run_id
)
SELECT a.run_id, min(resource_id) AS resource_id, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS timeouts,
  CAST(coalesce(min(rep.n), 0) AS BIGINT) AS repeated_offsets,
  min(requested_at) AS started_at, max(requested_at) AS ended_at,
  (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS duration_seconds
FROM api_replies a LEFT JOIN rep ON a.run_id = rep.run_id GROUP BY a.run_id"""

_NUM = "CASE WHEN regexp_full_match({c}, '" + DECIMAL_TEXT + "') THEN TRY_CAST({c} AS DECIMAL(38,6)) END"

API_RECORDS_TO_SILVER_SQL = f"""WITH b AS ({API_PAGES_TO_BRONZE_SQL}),
f AS (
  SELECT run_id, record_id, YEAR_MONTH, REGIONAL_OFFICE_NAME, PRACTICE_NAME, PRACTICE_CODE,
    BNF_CODE, BNF_DESCRIPTION, coalesce(ITEMS, '0') AS ITEMS, coalesce(NIC, '0') AS NIC,
    coalesce(ACTUAL_COST, '0') AS ACTUAL_COST
  FROM b WHERE YEAR_MONTH IS NOT NULL AND BNF_CODE IS NOT NULL AND BNF_DESCRIPTION IS NOT NULL
),
n AS (
  SELECT *, {_NUM.format(c="YEAR_MONTH")} AS ym, {_NUM.format(c="ITEMS")} AS it,
    {_NUM.format(c="NIC")} AS ni, {_NUM.format(c="ACTUAL_COST")} AS co
  FROM f
)
SELECT run_id, record_id, CAST(ym AS BIGINT) AS year_month,
  REGIONAL_OFFICE_NAME AS regional_office_name, PRACTICE_NAME AS practice_name,
  PRACTICE_CODE AS practice_code, BNF_CODE AS bnf_code, BNF_DESCRIPTION AS bnf_description,
  CAST(it AS BIGINT) AS items, CAST(ni AS DECIMAL(18,6)) AS nic, CAST(co AS DECIMAL(18,6)) AS actual_cost,
  TRY_CAST(substring(CAST(CAST(ym AS BIGINT) AS VARCHAR), 1, 4) AS INTEGER) AS year,
  TRY_CAST(substring(CAST(CAST(ym AS BIGINT) AS VARCHAR), 5, 2) AS INTEGER) AS month
FROM n
WHERE ym = floor(ym) AND it = floor(it) AND it > 0 AND ni >= 0 AND ni < 1000000000000
  AND co >= 0 AND co < 1000000000000"""
