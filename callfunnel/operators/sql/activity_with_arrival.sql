-- Clean dialler activity with its date of arrival, once for each work order of its product.
-- uses: activity_typed
SELECT o.work_order::BIGINT AS work_order, a.*
FROM activity_typed a
JOIN product_work_orders o
  ON o.product_id = a.product_id
 AND o.work_order IN (1220022, 1220005, 1220006, 1220007, 1220056, 1320025, 1220055, 1320030)
LEFT JOIN (SELECT product_id FROM product_groups) g ON g.product_id = a.product_id
