-- uses: agent_sales agent_campaign_activity
SELECT agent, period, campaign, 0::BIGINT AS attempts, 0::BIGINT AS contacts, units, amount
FROM agent_sales s
WHERE NOT EXISTS (SELECT 1 FROM agent_campaign_activity e WHERE e.agent = s.agent AND e.period = s.period)
  AND campaign <> 'TDC'
