-- Landed rows occurring more than once, identical in all 27 columns (DuckDB dialect).
SELECT *, COUNT(*) AS copies FROM shipment_records GROUP BY ALL HAVING COUNT(*) >= 2
