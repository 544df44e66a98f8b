-- Average weight of a bag per day, plant, packer and material (DuckDB dialect), from whole grams and
-- thousandths of a bag.
WITH loads AS (
  SELECT CAST(weighout_ts AS DATE) AS day, plant, packer, material,
         CAST(CAST(net_weight AS DECIMAL(38,3)) * 1000000 AS DOUBLE) AS grams,
         CAST(CAST(planned_qty AS DECIMAL(38,3)) * 1000 AS DOUBLE) AS bags
  FROM shipment_snapshot
  WHERE division = '01' AND weighout_ts IS NOT NULL AND planned_qty > 0 AND net_weight > 0
    AND plant IS NOT NULL AND packer IS NOT NULL AND material IS NOT NULL
)
SELECT day, plant, packer, material, COUNT(*) AS trucks,
       SUM(grams) / SUM(bags) AS kg_per_bag, MIN(grams / bags) AS lightest_kg, MAX(grams / bags) AS heaviest_kg
FROM loads GROUP BY ALL
