-- Departures known when a day closed in plant time (UTC+03:00), and those known now (DuckDB dialect).
-- The state of every shipment is rebuilt for each day on which any of its versions left.
WITH days AS (
  SELECT DISTINCT shipment_no, CAST(weighout_ts AS DATE) AS day FROM ranked_records WHERE weighout_ts IS NOT NULL
), states AS (
  SELECT d.day, 'then' AS state, r.*,
         row_number() OVER (PARTITION BY d.shipment_no, d.day ORDER BY r.version_rank) AS place
  FROM days d JOIN ranked_records r ON r.shipment_no = d.shipment_no
  WHERE epoch_us(r.landed_at) <= epoch_us(CAST(d.day + 1 AS TIMESTAMP) - INTERVAL 3 HOUR)
  UNION ALL
  SELECT CAST(weighout_ts AS DATE), 'now', r.*, 1 FROM ranked_records r WHERE version_rank = 1
)
SELECT day, plant, material,
       COUNT(*) FILTER (WHERE state = 'then') AS trucks_then,
       COUNT(*) FILTER (WHERE state = 'now') AS trucks_now,
       COALESCE(SUM(planned_qty) FILTER (WHERE state = 'then'), 0) AS qty_then,
       COALESCE(SUM(planned_qty) FILTER (WHERE state = 'now'), 0) AS qty_now,
       COALESCE(SUM(net_weight) FILTER (WHERE state = 'then'), 0) AS net_then,
       COALESCE(SUM(net_weight) FILTER (WHERE state = 'now'), 0) AS net_now
FROM states
WHERE place = 1 AND CAST(weighout_ts AS DATE) = day AND plant IS NOT NULL AND material IS NOT NULL
GROUP BY ALL
