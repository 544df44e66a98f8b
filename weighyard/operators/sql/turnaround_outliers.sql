-- Finished visits more than five median distances from the median stay of their plant and material (DuckDB dialect).
WITH stays AS (
  SELECT *, date_diff('second', weighin_ts, weighout_ts) AS stay_s FROM shipment_snapshot
  WHERE plant IS NOT NULL AND material IS NOT NULL AND weighout_ts > weighin_ts),
usual AS (
  SELECT plant, material, list_sort(list(stay_s))[(count(*) + 1) // 2] AS usual_s FROM stays GROUP BY plant, material),
distance AS (
  SELECT plant, material, greatest(list_sort(list(abs(stay_s - usual_s)))[(count(*) + 1) // 2], 60) AS distance_s
  FROM stays JOIN usual USING (plant, material) GROUP BY plant, material)
SELECT shipment_no, plant, material, truck_number, weighin_ts, weighout_ts, stay_s, usual_s, distance_s
FROM stays JOIN usual USING (plant, material) JOIN distance USING (plant, material)
WHERE abs(stay_s - usual_s) > 5 * distance_s
