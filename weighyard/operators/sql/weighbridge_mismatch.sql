-- Weighed-out shipments whose net weight differs from weigh-out minus weigh-in by more than 0.001 (DuckDB dialect).
SELECT shipment_no, plant, material, weighout_ts, weighin_weight, weighout_weight, net_weight,
       net_weight - (weighout_weight - weighin_weight) AS difference
FROM shipment_snapshot
WHERE weighout_ts IS NOT NULL AND weighout_weight > 0
  AND abs(net_weight - (weighout_weight - weighin_weight)) > 0.001
