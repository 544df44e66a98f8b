-- Board for scope 'all' and every plant of the master (DuckDB dialect), as separate aggregates.
WITH base AS (
  SELECT * FROM shipment_snapshot
  WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY AND material IS NOT NULL
), flagged AS (
  SELECT plant, material, planned_qty,
         weighin_ts IS NULL AS w,
         COALESCE(CAST(weighin_ts AS DATE) = DATE '2024-03-15', FALSE) AS i,
         COALESCE(CAST(weighout_ts AS DATE) = DATE '2024-03-15', FALSE) AS o
  FROM base
), scoped AS (
  SELECT 'all' AS scope, * FROM flagged
  UNION ALL
  SELECT f.plant AS scope, f.* FROM flagged f JOIN plants p ON f.plant = p.plant
), m AS (
  SELECT scope, material,
         CAST(COALESCE(SUM(CASE WHEN w THEN planned_qty END), 0) AS DECIMAL(28,3)) AS qty,
         COUNT(*) FILTER (WHERE w) AS trucks_awaiting,
         COUNT(*) FILTER (WHERE i) AS trucks_inside,
         COUNT(*) FILTER (WHERE o) AS trucks_departed
  FROM scoped WHERE w OR i OR o GROUP BY scope, material
), scopes AS (
  SELECT 'all' AS scope UNION ALL SELECT plant FROM plants
)
SELECT scope, material, FALSE AS is_total, qty, trucks_awaiting, trucks_inside, trucks_departed FROM m
UNION ALL
SELECT s.scope, 'Total', TRUE, CAST(COALESCE(SUM(m.qty), 0) AS DECIMAL(28,3)),
       COALESCE(SUM(m.trucks_awaiting), 0), COALESCE(SUM(m.trucks_inside), 0), COALESCE(SUM(m.trucks_departed), 0)
FROM scopes s LEFT JOIN m ON s.scope = m.scope GROUP BY s.scope
