-- Activity by the latest work order that each product had on the day of the row.
-- uses: activity_typed
WITH rows AS (
    SELECT *, coalesce(day, strptime((period * 100 + 1)::VARCHAR, '%Y%m%d')::DATE) AS worked_on FROM activity_typed
), placed AS (
    SELECT *, (SELECT p.work_order FROM product_work_orders p
               WHERE p.product_id = rows.product_id AND coalesce(p.valid_from <= worked_on, true)
               ORDER BY p.valid_from DESC NULLS LAST, p.work_order LIMIT 1) AS work_order
    FROM rows
)
SELECT work_order::BIGINT AS work_order, substr(period::VARCHAR, 1, 4) || '-' || substr(period::VARCHAR, 5, 2) AS month,
       sum(attempts)::BIGINT AS attempts, sum(contacts)::BIGINT AS contacts, sum(commitments)::BIGINT AS commitments,
       sum(amount)::BIGINT AS amount, count(DISTINCT agent) AS agents
FROM placed
WHERE work_order IN (1220022, 1220005, 1220006, 1220007, 1220056, 1320025, 1220055, 1320030)
GROUP BY ALL
