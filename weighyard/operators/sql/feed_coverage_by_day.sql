-- Shipment fetches per plant-time day: made, failed, rows landed, worst landing delay (DuckDB dialect).
WITH f AS (
  SELECT fetch_id, http_status,
         CAST(CAST(requested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' + INTERVAL 3 HOUR AS DATE) AS day,
         CAST(floor((epoch_us(landed_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS lag_s
  FROM feed_fetches WHERE record_type = 'S'
), r AS (SELECT fetch_id, COUNT(*) AS n FROM shipment_records GROUP BY fetch_id),
p AS (SELECT fetch_id, COUNT(*) AS n FROM feed_pages GROUP BY fetch_id)
SELECT day, COUNT(*) AS fetches, COUNT(*) FILTER (WHERE http_status <> 200) AS failed_fetches,
       CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS record_rows, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS page_rows,
       MAX(CASE WHEN http_status = 200 THEN lag_s END) AS max_landing_lag_s
FROM f LEFT JOIN r USING (fetch_id) LEFT JOIN p USING (fetch_id)
GROUP BY day
