-- uses: commissions_clean
SELECT agent, period, campaign, sum(units)::BIGINT AS units, sum(amount)::BIGINT AS amount
FROM commissions_clean GROUP BY agent, period, campaign
