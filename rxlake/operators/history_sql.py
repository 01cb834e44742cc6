"""Check SQL (DuckDB dialect) for revisions of figures and the practice dimension."""

from rxlake.operators.cleaning_sql import _COLS, _RECORD, SILVER_CTE

PUBLISHED_FIGURE_REVISIONS_SQL = f"""WITH records AS (
  SELECT CAST(substring(resource_id, 5, 6) AS INTEGER) AS release_period, {_RECORD}
  FROM epd_bronze WHERE regexp_full_match(resource_id, 'EPD_[0-9]{{6}}')
),
silver AS (
  SELECT min(release_period) AS release_period, {_COLS} FROM records GROUP BY ALL
),
valid AS (
  SELECT release_period, TRY_CAST(substring(CAST(year_month AS VARCHAR), 1, 4) AS INTEGER) AS year,
    TRY_CAST(substring(CAST(year_month AS VARCHAR), 5, 2) AS INTEGER) AS month, items,
    CASE WHEN actual_cost IS NULL OR isnan(actual_cost) THEN 0 ELSE actual_cost END AS cost,
    CASE WHEN nic IS NULL OR isnan(nic) THEN 0 ELSE nic END AS net
  FROM silver WHERE year_month IS NOT NULL AND bnf_code IS NOT NULL AND bnf_description IS NOT NULL
),
added AS (
  SELECT release_period, year, month, count(*) AS added_rows, sum(items) AS items,
    sum(CAST(cost AS DECIMAL(18,6))) AS cost
  FROM valid WHERE items > 0 AND net >= 0 AND net < 1e12 AND cost >= 0 AND cost < 1e12
  GROUP BY ALL
)
SELECT release_period, year, month,
  CAST(row_number() OVER (PARTITION BY year, month ORDER BY release_period) AS INTEGER) AS revision,
  added_rows,
  CAST(sum(items) OVER (PARTITION BY year, month ORDER BY release_period) AS BIGINT) AS total_items,
  CAST(sum(cost) OVER (PARTITION BY year, month ORDER BY release_period) AS DECIMAL(28,6)) AS total_cost
FROM added"""


def _most(column: str, value: str) -> str:
    return f"""{column}_counts AS (
  SELECT practice_code, period, {value} AS v, count(*) AS n FROM dated WHERE {value} IS NOT NULL GROUP BY ALL
),
{column}_most AS (
  SELECT practice_code, period, v FROM {column}_counts
  QUALIFY row_number() OVER (PARTITION BY practice_code, period ORDER BY n DESC, v DESC) = 1
)"""


PRACTICE_DIMENSION_SQL = f"""WITH {SILVER_CTE},
dated AS (
  SELECT *, year * 100 + month AS period FROM silver
  WHERE practice_code IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
),
{_most('name', "upper(trim(practice_name, ' '))")},
{_most('region', 'regional_office_name')},
{_most('postcode', 'postcode')},
monthly AS (
  SELECT m.practice_code, m.period, n.v AS name, r.v AS region, p.v AS postcode
  FROM (SELECT DISTINCT practice_code, period FROM dated) m
  LEFT JOIN name_most n USING (practice_code, period)
  LEFT JOIN region_most r USING (practice_code, period)
  LEFT JOIN postcode_most p USING (practice_code, period)
),
carried AS (
  SELECT practice_code, period, last_value(name IGNORE NULLS) OVER w AS name,
    last_value(region IGNORE NULLS) OVER w AS region, last_value(postcode IGNORE NULLS) OVER w AS postcode
  FROM monthly WINDOW w AS (PARTITION BY practice_code ORDER BY period)
),
starts AS (
  SELECT * FROM carried WINDOW w AS (PARTITION BY practice_code ORDER BY period)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
    OR region IS DISTINCT FROM lag(region) OVER w OR postcode IS DISTINCT FROM lag(postcode) OVER w
)
SELECT practice_code, CAST(row_number() OVER w AS INTEGER) AS version, name AS practice_name,
  region AS regional_office_name, postcode, period AS valid_from,
  CAST(strftime(strptime(CAST(lead(period) OVER w AS VARCHAR), '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS valid_to
FROM starts WINDOW w AS (PARTITION BY practice_code ORDER BY period)"""
