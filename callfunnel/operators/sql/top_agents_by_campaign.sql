-- uses: agent_monthly
SELECT period, campaign, rank, agent, units, amount, attempts, contacts FROM (
    SELECT *, (row_number() OVER (PARTITION BY period, campaign
               ORDER BY CASE WHEN campaign IN ('TDC TITULAR', 'TDC ADICIONAL') THEN units ELSE amount END DESC,
                        agent COLLATE "C" ASC))::INTEGER AS rank
    FROM agent_monthly
) WHERE rank <= 10
