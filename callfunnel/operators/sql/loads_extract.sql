-- The bank's campaign lead loads in the window.
SELECT l.load_id, l.period, l.product_id, l.load_type, coalesce(l.records, 0)::BIGINT AS records
FROM lead_loads l
JOIN (SELECT product_id FROM product_groups WHERE contains(upper(product_name), 'AURORA')) p
  ON p.product_id = l.product_id
WHERE l.load_type IN (1, 7) AND l.period >= 202503
  AND l.product_id NOT IN (763, 735, 685, 36, 27, 321, 221, 872, 222, 201, 848, 742, 786, 792)
