-- Trucks inside at the report moment and when they should leave, each compared with all longer finished visits
-- for its plant and material (DuckDB dialect).
WITH moment AS (SELECT TIMESTAMP '2024-03-15 14:30:00' AS now_at),
inside AS (
  SELECT s.*, now_at - weighin_ts AS so_far FROM shipment_snapshot s, moment
  WHERE weighin_ts <= now_at AND (weighout_ts IS NULL OR weighout_ts > now_at)),
visits AS (
  SELECT plant, material, weighout_ts - weighin_ts AS length FROM shipment_snapshot, moment
  WHERE weighout_ts > weighin_ts AND weighout_ts <= now_at)
SELECT shipment_no, i.plant, i.material, truck_number, weighin_ts, count(length) AS comparable_visits,
       weighin_ts + list_sort(list(length) FILTER (length IS NOT NULL))[(count(length) + 1) // 2] AS expected_weighout
FROM inside i LEFT JOIN visits v ON i.plant = v.plant AND i.material = v.material AND length > so_far
GROUP BY shipment_no, i.plant, i.material, truck_number, weighin_ts
