-- When planned trucks left, per plant, material and planned day (DuckDB dialect).
SELECT plant, material, CAST(planning_ts AS DATE) AS planned_day, COUNT(*) AS trucks_planned,
       COUNT(*) FILTER (WHERE CAST(weighout_ts AS DATE) = CAST(planning_ts AS DATE)) AS left_that_day,
       COUNT(*) FILTER (WHERE CAST(weighout_ts AS DATE) > CAST(planning_ts AS DATE)) AS left_later,
       COUNT(*) FILTER (WHERE CAST(weighout_ts AS DATE) < CAST(planning_ts AS DATE)) AS left_earlier,
       COUNT(*) FILTER (WHERE weighout_ts IS NULL) AS not_left,
       COALESCE(SUM(planned_qty), 0) AS qty_planned,
       COALESCE(SUM(planned_qty) FILTER (WHERE weighout_ts IS NOT NULL), 0) AS qty_left
FROM shipment_snapshot
WHERE plant IS NOT NULL AND material IS NOT NULL AND planning_ts IS NOT NULL
GROUP BY ALL
