-- Per plant and day, the median of how far empty trucks weigh off their own median weight (DuckDB dialect).
WITH weighings AS (
  SELECT plant, CAST(weighin_ts AS DATE) AS day, truck_number, weighin_weight FROM shipment_snapshot
  WHERE plant IS NOT NULL AND weighin_ts IS NOT NULL AND weighin_weight > 0 AND truck_number <> ''),
usual AS (
  SELECT truck_number, list_sort(list(weighin_weight))[(count(*) + 1) // 2] AS weight
  FROM weighings GROUP BY truck_number HAVING count(*) > 1)
SELECT plant, day, count(*) AS weighings, list_sort(list(weighin_weight - weight))[(count(*) + 1) // 2] AS drift
FROM weighings JOIN usual USING (truck_number) GROUP BY plant, day
