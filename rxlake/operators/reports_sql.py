"""Check SQL (DuckDB dialect) for the reports, with the test parameters.

Month reports use June 2025 and year reports 2024, periods the test tables
cover.
"""

from rxlake.operators.summaries_sql import (
    DRUG_SUMMARY_CTE,
    PRACTICE_SUMMARY_CTE,
    REGIONAL_TREND_CTE,
)

TEST_YEAR, TEST_MONTH = 2025, 6
TEST_FULL_YEAR = 2024

MONTH_TOTALS_SQL = f"""WITH {PRACTICE_SUMMARY_CTE}
SELECT CAST(sum(total_items) AS BIGINT) AS total_items,
       CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(count(DISTINCT practice_code) AS BIGINT) AS total_practices
FROM practice_summary WHERE year = {TEST_YEAR} AND month = {TEST_MONTH}"""

TOP_DRUGS_MONTH_SQL = f"""WITH {DRUG_SUMMARY_CTE}
SELECT bnf_description, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(total_items) AS BIGINT) AS total_items
FROM drug_summary WHERE year = {TEST_YEAR} AND month = {TEST_MONTH}
GROUP BY bnf_description
ORDER BY total_cost DESC, bnf_description ASC NULLS LAST LIMIT 10"""

REGION_COSTS_MONTH_SQL = f"""WITH {REGIONAL_TREND_CTE}
SELECT regional_office_name, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(total_items) AS BIGINT) AS total_items
FROM regional_trend WHERE year = {TEST_YEAR} AND month = {TEST_MONTH}
GROUP BY regional_office_name
ORDER BY total_cost DESC, regional_office_name ASC NULLS LAST"""

TOP_PRACTICES_MONTH_SQL = f"""WITH {PRACTICE_SUMMARY_CTE}
SELECT practice_name, practice_code, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(total_items) AS BIGINT) AS total_items
FROM practice_summary WHERE year = {TEST_YEAR} AND month = {TEST_MONTH}
GROUP BY practice_name, practice_code
ORDER BY total_cost DESC, practice_name ASC NULLS LAST, practice_code ASC NULLS LAST LIMIT 10"""

PRACTICE_DETAIL_MONTH_SQL = f"""WITH {PRACTICE_SUMMARY_CTE}
SELECT practice_name, practice_code, total_items, total_cost, total_nic, avg_cost_per_item
FROM practice_summary WHERE year = {TEST_YEAR} AND month = {TEST_MONTH}
ORDER BY total_cost DESC, practice_name ASC NULLS LAST, practice_code ASC NULLS LAST LIMIT 20"""

TOP_DRUGS_YEAR_SQL = f"""WITH {DRUG_SUMMARY_CTE}
SELECT bnf_description, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(total_items) AS BIGINT) AS total_items
FROM drug_summary WHERE year = {TEST_FULL_YEAR}
GROUP BY bnf_description
ORDER BY total_cost DESC, bnf_description ASC NULLS LAST LIMIT 10"""

MONTHLY_TREND_SQL = f"""WITH {REGIONAL_TREND_CTE}
SELECT month, CAST(sum(total_items) AS BIGINT) AS total_items,
       CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost
FROM regional_trend WHERE year = {TEST_FULL_YEAR}
GROUP BY month ORDER BY month"""

TOP_PRACTICES_YEAR_SQL = f"""WITH {PRACTICE_SUMMARY_CTE}
SELECT practice_name, practice_code, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(total_items) AS BIGINT) AS total_items
FROM practice_summary WHERE year = {TEST_FULL_YEAR}
GROUP BY practice_name, practice_code
ORDER BY total_cost DESC, practice_name ASC NULLS LAST, practice_code ASC NULLS LAST LIMIT 10"""

REGIONAL_COMPARISON_SQL = f"""WITH {REGIONAL_TREND_CTE}
SELECT regional_office_name, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(total_items) AS BIGINT) AS total_items,
       CAST(sum(avg_cost_per_practice) AS DOUBLE)
         / NULLIF(count(avg_cost_per_practice), 0) AS avg_cost_per_practice
FROM regional_trend WHERE year = {TEST_FULL_YEAR}
GROUP BY regional_office_name
ORDER BY total_cost DESC, regional_office_name ASC NULLS LAST"""

REGION_COST_SHARE_SQL = f"""WITH {REGIONAL_TREND_CTE},
r AS (
  SELECT regional_office_name, CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
         CAST(sum(total_items) AS BIGINT) AS total_items
  FROM regional_trend WHERE year = {TEST_YEAR} AND month = {TEST_MONTH}
  GROUP BY regional_office_name
),
t AS (SELECT sum(total_cost) AS national FROM r)
SELECT regional_office_name, total_cost, total_items,
  CAST(CAST((CAST(total_cost * 100000000 AS HUGEINT) * 200 + CAST(national * 1000000 AS HUGEINT))
    // NULLIF(CAST(national * 1000000 AS HUGEINT) * 2, 0) AS DECIMAL(36,0)) * 0.01
    AS DECIMAL(38,2)) AS cost_share_pct
FROM r, t
ORDER BY total_cost DESC, regional_office_name ASC NULLS LAST"""
