-- Customer names used with two or more customer numbers (DuckDB dialect).
WITH pairs AS (
  SELECT tedlr_customer_name AS customer, tedlr_customer_no AS customer_no, COUNT(*) AS n_rows
  FROM shipment_records WHERE tedlr_customer_name IS NOT NULL AND tedlr_customer_no IS NOT NULL GROUP BY ALL
), names AS (SELECT customer, COUNT(*) AS numbers FROM pairs GROUP BY customer HAVING COUNT(*) >= 2)
SELECT p.customer, p.customer_no, n.numbers, p.n_rows FROM pairs p JOIN names n ON p.customer = n.customer
