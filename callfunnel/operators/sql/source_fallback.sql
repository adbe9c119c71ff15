-- uses: activity_clean commissions_clean loads_extract ledger_conform billing_conform quality_clean
SELECT 'agent_activity' AS source, 'file' AS origin, (SELECT count(*) FROM agent_activity)::BIGINT AS rows,
       (SELECT count(*) FROM activity_clean)::BIGINT AS cleaned
UNION ALL SELECT 'agent_commissions' AS source, 'file' AS origin, (SELECT count(*) FROM agent_commissions)::BIGINT AS rows,
       (SELECT count(*) FROM commissions_clean)::BIGINT AS cleaned
UNION ALL SELECT 'lead_loads' AS source, 'file' AS origin, (SELECT count(*) FROM lead_loads)::BIGINT AS rows,
       (SELECT count(*) FROM loads_extract)::BIGINT AS cleaned
UNION ALL SELECT 'client_ledger' AS source, 'file' AS origin, (SELECT count(*) FROM client_ledger)::BIGINT AS rows,
       (SELECT count(*) FROM ledger_conform)::BIGINT AS cleaned
UNION ALL SELECT 'billing_lines' AS source, 'file' AS origin, (SELECT count(*) FROM billing_lines)::BIGINT AS rows,
       (SELECT count(*) FROM billing_conform)::BIGINT AS cleaned
UNION ALL SELECT 'quality_reviews' AS source, 'file' AS origin, (SELECT count(*) FROM quality_reviews)::BIGINT AS rows,
       (SELECT count(*) FROM quality_clean)::BIGINT AS cleaned
UNION ALL SELECT 'product_groups' AS source, 'file' AS origin, (SELECT count(*) FROM product_groups)::BIGINT AS rows,
       (SELECT count(*) FROM product_groups)::BIGINT AS cleaned
UNION ALL SELECT 'product_work_orders' AS source, 'file' AS origin, (SELECT count(*) FROM product_work_orders)::BIGINT AS rows,
       (SELECT count(*) FROM product_work_orders)::BIGINT AS cleaned
UNION ALL SELECT 'rate_responses' AS source, 'file' AS origin, (SELECT count(*) FROM rate_responses)::BIGINT AS rows,
       (SELECT count(*) FROM rate_responses)::BIGINT AS cleaned
