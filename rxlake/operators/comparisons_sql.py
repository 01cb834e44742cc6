"""Check SQL (DuckDB dialect) for comparisons with a benchmark or an earlier month."""

from rxlake.operators.cleaning_sql import SILVER_CTE

PRACTICE_PRICE_SAVINGS_SQL = f"""WITH {SILVER_CTE},
paid AS (
  SELECT practice_code, bnf_code, year, month, sum(actual_cost) AS cost, sum(total_quantity) AS quantity
  FROM silver WHERE practice_code IS NOT NULL AND isfinite(total_quantity) AND total_quantity > 0 GROUP BY ALL
),
benchmarks AS (
  SELECT bnf_code, year, month,
    list_sort(list(CAST(cost AS DOUBLE) / quantity))[CAST(ceil(count(*) / 10) AS BIGINT)] AS price
  FROM paid GROUP BY ALL
)
SELECT practice_code, p.year, p.month, count(*) AS n_drugs, CAST(sum(cost) AS DECIMAL(28,6)) AS total_cost,
  sum(greatest(0, CAST(cost AS DOUBLE) - b.price * quantity)) AS possible_saving
FROM paid p JOIN benchmarks b ON p.bnf_code = b.bnf_code AND p.year IS NOT DISTINCT FROM b.year
  AND p.month IS NOT DISTINCT FROM b.month
GROUP BY ALL"""

REGIONAL_COST_CHANGE_DRIVERS_SQL = f"""WITH {SILVER_CTE},
monthly AS (
  SELECT regional_office_name AS region, bnf_code, year, month, sum(items) AS i, sum(actual_cost) AS c
  FROM silver GROUP BY ALL
),
pairs AS (
  SELECT coalesce(n.region, p.region) AS region, coalesce(n.year, p.year + 1) AS year,
    coalesce(n.month, p.month) AS month, n.i, n.c, p.i AS i0, p.c AS c0
  FROM monthly n FULL JOIN monthly p ON n.region IS NOT DISTINCT FROM p.region AND n.bnf_code = p.bnf_code
    AND n.year = p.year + 1 AND n.month = p.month
)
SELECT region AS regional_office_name, year, month,
  CAST(sum(c) AS DECIMAL(28,6)) AS total_cost, CAST(sum(c0) AS DECIMAL(28,6)) AS prev_cost,
  coalesce(sum((i - i0) * CAST(c0 AS DOUBLE) / i0), 0) AS volume_effect,
  coalesce(sum(CAST(c AS DOUBLE) - i * CAST(c0 AS DOUBLE) / i0), 0) AS price_effect,
  CAST(coalesce(sum(c) FILTER (WHERE i0 IS NULL), 0) AS DECIMAL(28,6)) AS new_drugs,
  CAST(-coalesce(sum(c0) FILTER (WHERE i IS NULL), 0) AS DECIMAL(28,6)) AS dropped_drugs
FROM pairs WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL HAVING count(i) > 0 AND count(i0) > 0"""
