-- Customer names one typing error apart, all compared with all (DuckDB dialect).
WITH names AS (
  SELECT trim(regexp_replace(lower(customer), '[\s\x{A0}]+', ' ', 'g')) AS name, count(*) AS shipments
  FROM shipment_snapshot WHERE customer IS NOT NULL GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, CAST(a.shipments AS BIGINT) AS shipments_a, CAST(b.shipments AS BIGINT) AS shipments_b
FROM names a JOIN names b ON a.name < b.name
WHERE a.name <> '' AND abs(length(a.name) - length(b.name)) <= 1 AND damerau_levenshtein(a.name, b.name) = 1
