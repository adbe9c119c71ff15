-- uses: funnel_monthly agent_monthly ledger_monthly billing_reconciliation quality_by_campaign quality_by_cycle
SELECT DISTINCT dimension, value FROM (
    SELECT 'periods' AS dimension, CAST(period AS VARCHAR) AS value FROM funnel_monthly
    UNION ALL SELECT 'agent_campaigns', campaign FROM agent_monthly WHERE campaign NOT IN ('CONSUMO', 'TDC')
    UNION ALL SELECT 'ledger_months', month FROM ledger_monthly
    UNION ALL SELECT 'billing_months', month FROM billing_reconciliation
    UNION ALL SELECT 'products', product FROM billing_reconciliation WHERE product <> 'PLAN ZERO PER'
    UNION ALL SELECT 'quality_campaigns', campaign FROM quality_by_campaign
    UNION ALL SELECT 'quality_cycles', CAST(cycle AS VARCHAR) FROM quality_by_cycle
) WHERE value IS NOT NULL
