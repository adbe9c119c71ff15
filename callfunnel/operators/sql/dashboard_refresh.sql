-- uses: funnel_monthly funnel_daily loads_vs_attempts ledger_monthly ledger_daily agent_monthly top_agents_enriched headcount_monthly agent_time billing_reconciliation tariff_invoice indexed_fees_monthly billing_nowcast quality_by_cycle quality_by_campaign quality_by_agent dimension_values period_labels work_order_dim
SELECT 'funnel_monthly' AS dataset, count(*)::BIGINT AS row_count FROM funnel_monthly
UNION ALL SELECT 'funnel_daily' AS dataset, count(*)::BIGINT AS row_count FROM funnel_daily
UNION ALL SELECT 'loads_vs_attempts' AS dataset, count(*)::BIGINT AS row_count FROM loads_vs_attempts
UNION ALL SELECT 'ledger_monthly' AS dataset, count(*)::BIGINT AS row_count FROM ledger_monthly
UNION ALL SELECT 'ledger_daily' AS dataset, count(*)::BIGINT AS row_count FROM ledger_daily
UNION ALL SELECT 'agent_monthly' AS dataset, count(*)::BIGINT AS row_count FROM agent_monthly
UNION ALL SELECT 'top_agents_enriched' AS dataset, count(*)::BIGINT AS row_count FROM top_agents_enriched
UNION ALL SELECT 'headcount_monthly' AS dataset, count(*)::BIGINT AS row_count FROM headcount_monthly
UNION ALL SELECT 'agent_time' AS dataset, count(*)::BIGINT AS row_count FROM agent_time
UNION ALL SELECT 'billing_reconciliation' AS dataset, count(*)::BIGINT AS row_count FROM billing_reconciliation
UNION ALL SELECT 'tariff_invoice' AS dataset, count(*)::BIGINT AS row_count FROM tariff_invoice
UNION ALL SELECT 'indexed_fees_monthly' AS dataset, count(*)::BIGINT AS row_count FROM indexed_fees_monthly
UNION ALL SELECT 'billing_nowcast' AS dataset, count(*)::BIGINT AS row_count FROM billing_nowcast
UNION ALL SELECT 'quality_by_cycle' AS dataset, count(*)::BIGINT AS row_count FROM quality_by_cycle
UNION ALL SELECT 'quality_by_campaign' AS dataset, count(*)::BIGINT AS row_count FROM quality_by_campaign
UNION ALL SELECT 'quality_by_agent' AS dataset, count(*)::BIGINT AS row_count FROM quality_by_agent
UNION ALL SELECT 'dimension_values' AS dataset, count(*)::BIGINT AS row_count FROM dimension_values
UNION ALL SELECT 'period_labels' AS dataset, count(*)::BIGINT AS row_count FROM period_labels
UNION ALL SELECT 'work_order_dim' AS dataset, count(*)::BIGINT AS row_count FROM work_order_dim
