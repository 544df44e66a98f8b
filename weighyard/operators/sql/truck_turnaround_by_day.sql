-- Minutes at the plant per plant, material and weigh-out day (DuckDB dialect); quantiles by nearest rank.
WITH t AS (
  SELECT plant, material, CAST(weighout_ts AS DATE) AS day,
         date_diff('second', weighin_ts, weighout_ts) AS s
  FROM shipment_snapshot
  WHERE plant IS NOT NULL AND material IS NOT NULL AND weighin_ts IS NOT NULL AND weighout_ts IS NOT NULL
), g AS (
  SELECT plant, material, day,
         COUNT(*) FILTER (WHERE s >= 0) AS trucks,
         SUM(s) FILTER (WHERE s >= 0) AS total_s,
         list_sort(list(s / 60.0) FILTER (WHERE s >= 0)) AS m,
         COUNT(*) FILTER (WHERE s < 0) AS inverted_trucks
  FROM t GROUP BY plant, material, day
)
SELECT plant, material, day, trucks,
       total_s / (60.0 * trucks) AS avg_minutes,
       m[greatest(CAST(ceil(0.5 * trucks) AS BIGINT), 1)] AS p50_minutes,
       m[greatest(CAST(ceil(0.9 * trucks) AS BIGINT), 1)] AS p90_minutes,
       m[trucks] AS max_minutes,
       inverted_trucks
FROM g
