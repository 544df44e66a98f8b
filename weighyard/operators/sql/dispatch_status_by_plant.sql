-- Board of each reported plant (DuckDB dialect), as separate aggregates with a Total per plant.
WITH base AS (
  SELECT s.* FROM shipment_snapshot s JOIN plants p ON s.plant = p.plant AND p.reported
  WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY AND material IS NOT NULL
), flagged AS (
  SELECT plant, material, planned_qty,
         weighin_ts IS NULL AS w,
         COALESCE(CAST(weighin_ts AS DATE) = DATE '2024-03-15', FALSE) AS i,
         COALESCE(CAST(weighout_ts AS DATE) = DATE '2024-03-15', FALSE) AS o
  FROM base
), m AS (
  SELECT plant, material,
         CAST(COALESCE(SUM(CASE WHEN w THEN planned_qty END), 0) AS DECIMAL(28,3)) AS qty,
         COUNT(*) FILTER (WHERE w) AS trucks_awaiting,
         COUNT(*) FILTER (WHERE i) AS trucks_inside,
         COUNT(*) FILTER (WHERE o) AS trucks_departed
  FROM flagged WHERE w OR i OR o GROUP BY plant, material
)
SELECT plant, material, FALSE AS is_total, qty, trucks_awaiting, trucks_inside, trucks_departed FROM m
UNION ALL
SELECT p.plant, 'Total', TRUE, CAST(COALESCE(SUM(m.qty), 0) AS DECIMAL(28,3)),
       COALESCE(SUM(m.trucks_awaiting), 0), COALESCE(SUM(m.trucks_inside), 0), COALESCE(SUM(m.trucks_departed), 0)
FROM plants p LEFT JOIN m ON p.plant = m.plant WHERE p.reported GROUP BY p.plant
