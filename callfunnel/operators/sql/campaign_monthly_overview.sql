-- uses: funnel_monthly loads_by_campaign agent_monthly funnel_conversion quality_by_campaign
SELECT f.period, f.campaign, f.attempts, f.contacts, f.commitments, f.amount,
       coalesce(l.records, 0)::BIGINT AS records,
       coalesce(s.units, 0)::BIGINT AS units, coalesce(s.sold_amount, 0)::BIGINT AS sold_amount,
       c.client_operations, q.mean_score, coalesce(q.scored, 0)::BIGINT AS scored
FROM funnel_monthly f
LEFT JOIN loads_by_campaign l USING (period, campaign)
LEFT JOIN (SELECT period, campaign, sum(units) AS units, sum(amount) AS sold_amount FROM agent_monthly GROUP BY ALL) s USING (period, campaign)
LEFT JOIN funnel_conversion c USING (period, campaign)
LEFT JOIN quality_by_campaign q USING (period, campaign)
