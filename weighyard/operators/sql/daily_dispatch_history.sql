-- Weigh-ins and departures per plant, material and day over the whole snapshot (DuckDB dialect).
WITH base AS (SELECT * FROM shipment_snapshot WHERE plant IS NOT NULL AND material IS NOT NULL),
days AS (
  SELECT plant, material, CAST(weighin_ts AS DATE) AS day FROM base WHERE weighin_ts IS NOT NULL
  UNION
  SELECT plant, material, CAST(weighout_ts AS DATE) FROM base WHERE weighout_ts IS NOT NULL
)
SELECT d.plant, d.material, d.day,
       (SELECT COUNT(*) FROM base b WHERE b.plant = d.plant AND b.material = d.material
          AND CAST(b.weighin_ts AS DATE) = d.day) AS trucks_weighed_in,
       (SELECT COUNT(*) FROM base b WHERE b.plant = d.plant AND b.material = d.material
          AND CAST(b.weighout_ts AS DATE) = d.day) AS trucks_departed,
       (SELECT CAST(COALESCE(SUM(planned_qty), 0) AS DECIMAL(28,3)) FROM base b WHERE b.plant = d.plant
          AND b.material = d.material AND CAST(b.weighout_ts AS DATE) = d.day) AS departed_planned_qty,
       (SELECT CAST(COALESCE(SUM(net_weight), 0) AS DECIMAL(28,3)) FROM base b WHERE b.plant = d.plant
          AND b.material = d.material AND CAST(b.weighout_ts AS DATE) = d.day) AS departed_net_weight
FROM days d
