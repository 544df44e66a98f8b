-- Consolidated board (DuckDB dialect), written as four separate aggregates outer-joined by
-- material plus a total, to check the fused grouping-sets plan independently.
WITH base AS (
  SELECT * FROM shipment_snapshot
  WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY AND material IS NOT NULL
), w AS (
  SELECT material, COALESCE(SUM(planned_qty), 0) AS qty, COUNT(*) AS trucks_awaiting FROM base WHERE weighin_ts IS NULL GROUP BY material
), i AS (
  SELECT material, COUNT(*) AS trucks_inside FROM base WHERE CAST(weighin_ts AS DATE) = DATE '2024-03-15' GROUP BY material
), o AS (
  SELECT material, COUNT(*) AS trucks_departed FROM base WHERE CAST(weighout_ts AS DATE) = DATE '2024-03-15' GROUP BY material
), m AS (
  SELECT COALESCE(w.material, i.material, o.material) AS material,
         CAST(COALESCE(w.qty, 0) AS DECIMAL(28,3)) AS qty,
         COALESCE(w.trucks_awaiting, 0) AS trucks_awaiting,
         COALESCE(i.trucks_inside, 0) AS trucks_inside,
         COALESCE(o.trucks_departed, 0) AS trucks_departed
  FROM w FULL JOIN i ON w.material = i.material
         FULL JOIN o ON COALESCE(w.material, i.material) = o.material
)
SELECT material, FALSE AS is_total, qty, trucks_awaiting, trucks_inside, trucks_departed FROM m
UNION ALL
SELECT 'Total', TRUE, CAST(COALESCE(SUM(qty), 0) AS DECIMAL(28,3)), COALESCE(SUM(trucks_awaiting), 0),
       COALESCE(SUM(trucks_inside), 0), COALESCE(SUM(trucks_departed), 0) FROM m
