"""SQL that computes groups of similar practices by comparing all pairs."""

from rxlake.operators.cleaning_sql import SILVER_CTE

PRACTICE_SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {SILVER_CTE},
spent AS (
  SELECT practice_code, bnf_code, CAST(sum(actual_cost) AS DOUBLE) AS cost FROM silver
  WHERE year = 2024 AND practice_code IS NOT NULL GROUP BY ALL),
lengths AS (SELECT practice_code, sqrt(sum(cost * cost)) AS length FROM spent GROUP BY ALL HAVING length > 0),
links AS (
  SELECT x.practice_code AS a, y.practice_code AS b
  FROM spent x JOIN spent y ON x.bnf_code = y.bnf_code AND x.practice_code <> y.practice_code
  JOIN lengths p ON p.practice_code = x.practice_code JOIN lengths q ON q.practice_code = y.practice_code
  GROUP BY ALL HAVING sum(x.cost * y.cost / p.length / q.length) >= 0.95),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT a AS practice_code, min(b) AS component_id, count(*) AS component_size FROM reached GROUP BY a
"""
