"""Check SQL (DuckDB dialect) for the analyses over silver and gold.

Yearly analyses use 2024, a complete year of the test tables.
"""

from rxlake.operators.cleaning_sql import SILVER_CTE
from rxlake.operators.summaries_sql import DRUG_SUMMARY_CTE, PRACTICE_SUMMARY_CTE, REGIONAL_TREND_CTE

TEST_FULL_YEAR = 2024

PRACTICE_NAME_VARIANTS_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT practice_code, practice_name, min(year_month) AS first_year_month,
    max(year_month) AS last_year_month, CAST(count(*) AS BIGINT) AS n_rows
  FROM silver WHERE practice_code IS NOT NULL GROUP BY practice_code, practice_name
)
SELECT * FROM p WHERE practice_code IN (
  SELECT practice_code FROM p GROUP BY practice_code HAVING count(*) >= 2)"""

DRUG_DESCRIPTION_COLLISIONS_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT bnf_description, bnf_code, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost
  FROM silver GROUP BY bnf_description, bnf_code
)
SELECT * FROM p WHERE bnf_description IN (
  SELECT bnf_description FROM p GROUP BY bnf_description HAVING count(bnf_code) >= 2)"""

PRACTICE_REGION_CHANGES_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT practice_code, regional_office_name, CAST(count(*) AS BIGINT) AS n_rows,
    min(year_month) AS first_year_month, max(year_month) AS last_year_month
  FROM silver WHERE practice_code IS NOT NULL AND regional_office_name IS NOT NULL
  GROUP BY practice_code, regional_office_name
)
SELECT * FROM p WHERE practice_code IN (
  SELECT practice_code FROM p GROUP BY practice_code HAVING count(*) >= 2)"""

PRACTICE_MISSING_MONTHS_SQL = f"""WITH {SILVER_CTE},
a AS (
  SELECT DISTINCT practice_code, year * 12 + month - 1 AS m FROM silver
  WHERE practice_code IS NOT NULL AND month BETWEEN 1 AND 12
),
s AS (SELECT practice_code, min(m) AS lo, max(m) AS hi FROM a GROUP BY practice_code),
g AS (SELECT practice_code, unnest(generate_series(lo + 1, hi - 1)) AS m FROM s WHERE hi - lo > 1)
SELECT g.practice_code, CAST(g.m // 12 AS INTEGER) AS year, CAST(g.m % 12 + 1 AS INTEGER) AS month
FROM g ANTI JOIN a ON g.practice_code = a.practice_code AND g.m = a.m"""

DRUG_FIRST_LAST_SEEN_SQL = f"""WITH {SILVER_CTE}
SELECT bnf_code, min(year_month) AS first_year_month, max(year_month) AS last_year_month,
  CAST(count(DISTINCT year_month) AS BIGINT) AS n_months, CAST(sum(items) AS BIGINT) AS total_items
FROM silver GROUP BY bnf_code"""

UNUSUAL_COST_PER_ITEM_LINES_SQL = f"""WITH {SILVER_CTE},
l AS (
  SELECT practice_code, bnf_code, year, month, items, actual_cost,
    CAST(actual_cost AS DOUBLE) / CAST(items AS DOUBLE) AS cost_per_item
  FROM silver
),
m AS (
  SELECT bnf_code, year, month, median(cost_per_item) AS med, count(*) AS n
  FROM l GROUP BY bnf_code, year, month
)
SELECT l.practice_code, l.bnf_code, l.year, l.month, l.items, l.actual_cost, l.cost_per_item,
  m.med AS median_cost_per_item
FROM l JOIN m ON l.bnf_code = m.bnf_code AND l.year IS NOT DISTINCT FROM m.year
  AND l.month IS NOT DISTINCT FROM m.month
WHERE m.n >= 5 AND m.med > 0 AND l.cost_per_item > 10 * m.med"""

COST_PER_ITEM_OUTLIER_PRACTICES_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT practice_code, year, month,
    CAST(sum(actual_cost) AS DOUBLE) / CAST(sum(items) AS DOUBLE) AS cost_per_item
  FROM silver WHERE practice_code IS NOT NULL GROUP BY practice_code, year, month
),
m AS (SELECT year, month, median(cost_per_item) AS med FROM p GROUP BY year, month)
SELECT p.practice_code, p.year, p.month, p.cost_per_item, m.med AS median_cost_per_item,
  p.cost_per_item / m.med AS ratio
FROM p JOIN m ON p.year IS NOT DISTINCT FROM m.year AND p.month IS NOT DISTINCT FROM m.month
WHERE p.cost_per_item > 3 * m.med"""

NIC_DISCOUNT_BY_DRUG_YEAR_SQL = f"""WITH {SILVER_CTE},
g AS (
  SELECT bnf_code, year, CAST(sum(nic) AS DECIMAL(28,6)) AS total_nic,
    CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost
  FROM silver GROUP BY bnf_code, year
)
SELECT bnf_code, year, total_nic, total_cost,
  CASE WHEN total_nic <> 0 THEN CAST((total_nic - total_cost) * 100 AS DOUBLE)
    / CAST(total_nic AS DOUBLE) END AS discount_pct
FROM g"""

BNF_CHAPTER_MONTHLY_COST_SQL = f"""WITH {SILVER_CTE}
SELECT substring(bnf_code, 1, 2) AS chapter, year, month,
  CAST(sum(items) AS BIGINT) AS total_items, CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost,
  CAST(count(DISTINCT bnf_code) AS BIGINT) AS n_codes
FROM silver GROUP BY substring(bnf_code, 1, 2), year, month"""

PRACTICE_DRUG_CONCENTRATION_SQL = f"""WITH {SILVER_CTE},
d AS (
  SELECT practice_code, year, month, bnf_code, sum(actual_cost) AS c
  FROM silver WHERE practice_code IS NOT NULL GROUP BY practice_code, year, month, bnf_code
),
g AS (
  SELECT practice_code, year, month, CAST(count(*) AS BIGINT) AS n_drugs,
    CAST(sum(c) AS DECIMAL(28,6)) AS total_cost,
    sum(CAST(c AS DOUBLE) * CAST(c AS DOUBLE)) AS sq, max(c) AS top
  FROM d GROUP BY practice_code, year, month
)
SELECT practice_code, year, month, n_drugs, total_cost,
  sq / (CAST(total_cost AS DOUBLE) * CAST(total_cost AS DOUBLE)) AS hhi,
  CAST(top AS DOUBLE) / CAST(total_cost AS DOUBLE) AS top_drug_share
FROM g WHERE total_cost > 0"""

DRUG_PRACTICE_REACH_SQL = f"""WITH {SILVER_CTE},
d AS (
  SELECT bnf_code, year, month, CAST(count(DISTINCT practice_code) AS BIGINT) AS num_practices
  FROM silver GROUP BY bnf_code, year, month
),
a AS (
  SELECT year, month, CAST(count(DISTINCT practice_code) AS BIGINT) AS active_practices
  FROM silver GROUP BY year, month
)
SELECT d.bnf_code, d.year, d.month, d.num_practices, a.active_practices,
  CASE WHEN a.active_practices <> 0
    THEN CAST(d.num_practices * 100 AS DOUBLE) / CAST(a.active_practices AS DOUBLE) END AS reach_pct
FROM d LEFT JOIN a ON d.year IS NOT DISTINCT FROM a.year AND d.month IS NOT DISTINCT FROM a.month"""

PRACTICE_SHARE_OF_REGION_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT regional_office_name, practice_code, year, month,
    CAST(sum(actual_cost) AS DECIMAL(28,6)) AS practice_cost
  FROM silver WHERE practice_code IS NOT NULL AND regional_office_name IS NOT NULL
  GROUP BY regional_office_name, practice_code, year, month
),
r AS (
  SELECT *, CAST(sum(practice_cost) OVER (PARTITION BY regional_office_name, year, month)
    AS DECIMAL(28,6)) AS region_cost FROM p
)
SELECT *, CASE WHEN region_cost <> 0 THEN CAST(practice_cost * 100 AS DOUBLE)
  / CAST(region_cost AS DOUBLE) END AS share_pct FROM r"""

QUARTERLY_REGION_ROLLUP_SQL = f"""WITH {SILVER_CTE},
q AS (SELECT *, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter FROM silver
      WHERE month BETWEEN 1 AND 12)
SELECT 'region_quarter' AS level, regional_office_name, year, quarter,
  CAST(sum(items) AS BIGINT) AS total_items, CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost
FROM q GROUP BY regional_office_name, year, quarter
UNION ALL
SELECT 'region_year', regional_office_name, year, CAST(NULL AS INTEGER),
  CAST(sum(items) AS BIGINT), CAST(sum(actual_cost) AS DECIMAL(28,6))
FROM q GROUP BY regional_office_name, year
UNION ALL
SELECT 'year', CAST(NULL AS VARCHAR), year, CAST(NULL AS INTEGER),
  CAST(sum(items) AS BIGINT), CAST(sum(actual_cost) AS DECIMAL(28,6))
FROM q GROUP BY year"""

TOP_DRUGS_PER_REGION_MONTH_SQL = f"""WITH {SILVER_CTE},
g AS (
  SELECT regional_office_name, year, month, bnf_description,
    CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost, CAST(sum(items) AS BIGINT) AS total_items
  FROM silver GROUP BY regional_office_name, year, month, bnf_description
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY regional_office_name, year, month
    ORDER BY total_cost DESC, bnf_description ASC) AS INTEGER) AS rank FROM g
)
SELECT regional_office_name, year, month, rank, bnf_description, total_cost, total_items
FROM r WHERE rank <= 5"""

DRUG_COST_PARETO_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT bnf_code, CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost
  FROM silver WHERE year = {TEST_FULL_YEAR} GROUP BY bnf_code
),
r AS (
  SELECT bnf_code, total_cost,
    CAST(row_number() OVER (ORDER BY total_cost DESC, bnf_code ASC) AS INTEGER) AS cost_rank,
    CAST(sum(total_cost) OVER (ORDER BY total_cost DESC, bnf_code ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
      / CAST(sum(total_cost) OVER () AS DOUBLE) AS cumulative_share
  FROM p
)
SELECT * FROM r WHERE cost_rank <= coalesce(
  (SELECT min(cost_rank) FROM r WHERE cumulative_share >= 0.8), 2147483647)"""

TOP_GROWING_DRUGS_YEAR_SQL = f"""WITH {DRUG_SUMMARY_CTE},
g AS (
  SELECT bnf_description,
    CAST(coalesce(sum(total_cost) FILTER (WHERE year = {TEST_FULL_YEAR}), 0) AS DECIMAL(38,6)) AS cost,
    CAST(coalesce(sum(total_cost) FILTER (WHERE year = {TEST_FULL_YEAR - 1}), 0)
      AS DECIMAL(38,6)) AS prev_cost
  FROM drug_summary WHERE year IN ({TEST_FULL_YEAR}, {TEST_FULL_YEAR - 1})
  GROUP BY bnf_description
)
SELECT bnf_description, cost, prev_cost, CAST(cost - prev_cost AS DECIMAL(38,6)) AS growth
FROM g ORDER BY growth DESC, bnf_description ASC LIMIT 10"""

DRUG_COST_RANK_WITHIN_MONTH_SQL = f"""WITH {DRUG_SUMMARY_CTE}
SELECT bnf_code, bnf_description, year, month, total_cost,
  CAST(rank() OVER (PARTITION BY year, month ORDER BY total_cost DESC) AS INTEGER) AS cost_rank,
  CASE WHEN sum(total_cost) OVER (PARTITION BY year, month) <> 0
    THEN CAST(total_cost * 100 AS DOUBLE)
      / CAST(sum(total_cost) OVER (PARTITION BY year, month) AS DOUBLE) END AS cost_share_pct
FROM drug_summary"""

PRACTICE_COST_MONTH_OVER_MONTH_SQL = f"""WITH {PRACTICE_SUMMARY_CTE},
p AS (
  SELECT practice_code, practice_name, year, month, total_cost, year * 12 + month - 1 AS m
  FROM practice_summary WHERE practice_code IS NOT NULL AND month BETWEEN 1 AND 12
)
SELECT a.practice_code, a.practice_name, a.year, a.month, a.total_cost, b.total_cost AS prev_cost,
  CAST(a.total_cost - b.total_cost AS DECIMAL(29,6)) AS change,
  CASE WHEN b.total_cost <> 0 THEN CAST((a.total_cost - b.total_cost) * 100 AS DOUBLE)
    / CAST(b.total_cost AS DOUBLE) END AS change_pct
FROM p a LEFT JOIN p b ON a.practice_code = b.practice_code
  AND a.practice_name IS NOT DISTINCT FROM b.practice_name AND b.m = a.m - 1"""

REGION_CUMULATIVE_COST_SQL = f"""WITH {REGIONAL_TREND_CTE}
SELECT regional_office_name, year, month, total_cost, total_items,
  CAST(sum(total_cost) OVER w AS DECIMAL(38,6)) AS ytd_cost,
  CAST(sum(total_items) OVER w AS BIGINT) AS ytd_items
FROM regional_trend
WINDOW w AS (PARTITION BY regional_office_name, year ORDER BY month
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

REGION_ROLLING_COST_SQL = f"""WITH {REGIONAL_TREND_CTE},
r AS (SELECT *, year * 12 + month - 1 AS m FROM regional_trend WHERE month BETWEEN 1 AND 12)
SELECT regional_office_name, year, month, total_cost,
  CAST(sum(total_cost) OVER w AS DOUBLE) / count(*) OVER w AS rolling_3m_cost,
  CAST(count(*) OVER w AS INTEGER) AS n_months
FROM r
WINDOW w AS (PARTITION BY regional_office_name ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

DRUG_COST_PER_ITEM_YOY_SQL = f"""WITH {DRUG_SUMMARY_CTE},
p AS (
  SELECT bnf_code, year, month, CAST(sum(total_items) AS BIGINT) AS total_items,
    CASE WHEN sum(total_items) <> 0 THEN CAST(sum(total_cost) AS DOUBLE)
      / CAST(sum(total_items) AS DOUBLE) END AS cost_per_item
  FROM drug_summary GROUP BY bnf_code, year, month
)
SELECT a.bnf_code, a.year, a.month, a.total_items, a.cost_per_item,
  b.cost_per_item AS prev_year_cost_per_item,
  CASE WHEN b.cost_per_item <> 0 THEN (a.cost_per_item / b.cost_per_item - 1) * 100 END AS yoy_pct
FROM p a LEFT JOIN p b ON a.bnf_code = b.bnf_code AND b.year = a.year - 1
  AND a.month IS NOT DISTINCT FROM b.month"""
