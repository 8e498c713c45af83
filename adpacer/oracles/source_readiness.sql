-- Row counts of the report's inputs and whether each has rows.
WITH c AS (
  SELECT 'recommendations' AS source, count(*) AS rows FROM recommendations
  UNION ALL SELECT 'fx_rates', count(*) FROM fx_rates
)
SELECT source, rows, rows > 0 AS ready FROM c
UNION ALL
SELECT 'all', CAST(sum(rows) AS BIGINT), bool_and(rows > 0) FROM c
