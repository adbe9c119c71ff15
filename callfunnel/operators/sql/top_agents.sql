-- uses: commissions_clean
WITH a AS (SELECT agent, sum(units)::BIGINT AS units, sum(amount)::BIGINT AS amount FROM commissions_clean GROUP BY agent)
SELECT (row_number() OVER (ORDER BY amount DESC, agent COLLATE "C" ASC))::INTEGER AS rank, agent, units, amount
FROM a QUALIFY rank <= 15
