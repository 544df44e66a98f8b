-- Per plant and day of weigh-out, how long after it the feed first reported one for the truck (DuckDB dialect).
WITH first_reports AS (
  SELECT shipment_no, min(landed_at) AS first_report FROM ranked_records
  WHERE weighout_ts IS NOT NULL AND landed_at IS NOT NULL GROUP BY shipment_no),
timed AS (
  SELECT plant, CAST(weighout_ts AS DATE) AS day, first_report,
         CAST(floor(epoch_us(first_report) / 1000000.0) - epoch(weighout_ts) + 3 * 3600 AS BIGINT) AS delay
  FROM shipment_snapshot LEFT JOIN first_reports USING (shipment_no) WHERE weighout_ts IS NOT NULL AND plant IS NOT NULL),
listed AS (
  SELECT plant, day, count(*) AS departures, count(delay) AS n, list_sort(list(delay) FILTER (delay IS NOT NULL)) AS delays,
         max(first_report) AS complete_at
  FROM timed GROUP BY plant, day)
SELECT plant, day, departures, delays[(n + 1) // 2] AS p50_delay_s, delays[(95 * n + 99) // 100] AS p95_delay_s,
       delays[n] AS max_delay_s, complete_at
FROM listed
