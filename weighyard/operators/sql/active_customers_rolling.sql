-- Each day compared with all departures of the 28 days before it (DuckDB dialect).
WITH served AS (
  SELECT DISTINCT plant, customer_no, CAST(weighout_ts AS DATE) AS d FROM shipment_snapshot
  WHERE weighout_ts IS NOT NULL AND plant IS NOT NULL AND customer_no <> ''),
days AS (
  SELECT plant, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM served GROUP BY plant),
recent AS (
  SELECT days.plant, day, customer_no, day - max(d) AS ago, count(d) AS times
  FROM days LEFT JOIN served ON served.plant = days.plant AND d BETWEEN day - 28 AND day
  GROUP BY days.plant, day, customer_no)
SELECT plant, day, count(*) FILTER (WHERE ago < 7) AS active_7, count(*) FILTER (WHERE ago < 28) AS active_28,
       count(*) FILTER (WHERE ago = 0 AND times = 1) AS won, count(*) FILTER (WHERE ago = 28) AS lost
FROM recent GROUP BY plant, day
