"""Check SQL (DuckDB dialect) for the gold summaries.

Rounded ratios use integer arithmetic on the unscaled sums, because DuckDB
divides decimals as doubles; ``HALF_UP_2`` spells that out.
"""

from rxlake.operators.cleaning_sql import SILVER_CTE, TEST_RUN_AT


def half_up_2(num: str, den: str) -> str:
    """SQL for ``round(num / den, 2)``, half away from zero, for num >= 0 with six decimals."""
    return (f"CAST(CAST((CAST({num} * 1000000 AS HUGEINT) * 200 + CAST({den} * 1000000 AS HUGEINT))"
            f" // NULLIF(CAST({den} * 1000000 AS HUGEINT) * 2, 0) AS DECIMAL(36,0)) * 0.01"
            f" AS DECIMAL(25,2))")


PRACTICE_SUMMARY_CTE = SILVER_CTE + """,
practice_summary AS (
  SELECT practice_code, practice_name, total_cost, total_items, total_nic,
    """ + half_up_2("total_cost", "total_items") + f""" AS avg_cost_per_item,
    TIMESTAMP '{TEST_RUN_AT}' AS gold_processed_at, year, month
  FROM (
    SELECT practice_code, practice_name, year, month,
      CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost,
      CAST(sum(items) AS BIGINT) AS total_items,
      CAST(sum(nic) AS DECIMAL(28,6)) AS total_nic
    FROM silver GROUP BY practice_code, practice_name, year, month)
)"""

DRUG_SUMMARY_CTE = SILVER_CTE + f""",
drug_summary AS (
  SELECT bnf_code, bnf_description,
    CAST(sum(items) AS BIGINT) AS total_items,
    CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost,
    CAST(sum(nic) AS DECIMAL(28,6)) AS total_nic,
    CAST(count(DISTINCT practice_code) AS BIGINT) AS num_practices,
    TIMESTAMP '{TEST_RUN_AT}' AS gold_processed_at, year, month
  FROM silver GROUP BY bnf_code, bnf_description, year, month
)"""

REGIONAL_TREND_CTE = SILVER_CTE + """,
regional_trend AS (
  SELECT regional_office_name, total_items, total_cost, num_practices,
    """ + half_up_2("total_cost", "num_practices") + f""" AS avg_cost_per_practice,
    TIMESTAMP '{TEST_RUN_AT}' AS gold_processed_at, year, month
  FROM (
    SELECT regional_office_name, year, month,
      CAST(sum(items) AS BIGINT) AS total_items,
      CAST(sum(actual_cost) AS DECIMAL(28,6)) AS total_cost,
      CAST(count(DISTINCT practice_code) AS BIGINT) AS num_practices
    FROM silver GROUP BY regional_office_name, year, month)
)"""

PRACTICE_SUMMARY_SQL = f"WITH {PRACTICE_SUMMARY_CTE} SELECT * FROM practice_summary"
DRUG_SUMMARY_SQL = f"WITH {DRUG_SUMMARY_CTE} SELECT * FROM drug_summary"
REGIONAL_TREND_SQL = f"WITH {REGIONAL_TREND_CTE} SELECT * FROM regional_trend"

GOLD_CONSISTENCY_CHECK_SQL = f"""WITH {SILVER_CTE},
s AS (SELECT year, month, CAST(sum(items) AS BIGINT) AS silver_items,
        CAST(sum(actual_cost) AS DECIMAL(28,6)) AS silver_cost FROM silver GROUP BY year, month),
p AS (SELECT year, month, CAST(sum(items) AS BIGINT) AS practice_items,
        CAST(sum(actual_cost) AS DECIMAL(28,6)) AS practice_cost FROM silver GROUP BY year, month)
SELECT s.year, s.month, silver_items, silver_cost,
  silver_items AS practice_items, silver_cost AS practice_cost,
  silver_items AS drug_items, silver_cost AS drug_cost,
  silver_items AS region_items, silver_cost AS region_cost, true AS consistent
FROM s"""

REGISTER_GOLD_TABLES_SQL = f"""WITH {SILVER_CTE},
p AS (SELECT DISTINCT practice_code, practice_name, year, month FROM silver),
d AS (SELECT DISTINCT bnf_code, bnf_description, year, month FROM silver),
r AS (SELECT DISTINCT regional_office_name, year, month FROM silver)
SELECT 'practice_summary' AS table_name, year, month, CAST(count(*) AS BIGINT) AS n_rows
FROM p GROUP BY year, month
UNION ALL
SELECT 'drug_summary', year, month, CAST(count(*) AS BIGINT) FROM d GROUP BY year, month
UNION ALL
SELECT 'regional_trend', year, month, CAST(count(*) AS BIGINT) FROM r GROUP BY year, month"""
