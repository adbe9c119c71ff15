-- uses: agent_campaign_activity agent_sales
WITH t AS (SELECT agent, period, sum(attempts) AS total FROM agent_campaign_activity GROUP BY agent, period),
     s AS (SELECT agent, period, sum(units) AS u, sum(amount) AS a FROM agent_sales GROUP BY agent, period)
SELECT e.agent, e.period, e.campaign, e.attempts, e.contacts,
       CASE WHEN t.total <> 0 AND s.u IS NOT NULL
            THEN round_even(CAST(s.u AS DOUBLE) * (CAST(e.attempts AS DOUBLE) / t.total), 0) ELSE 0 END::BIGINT AS units,
       CASE WHEN t.total <> 0 AND s.u IS NOT NULL
            THEN round_even(CAST(s.a AS DOUBLE) * (CAST(e.attempts AS DOUBLE) / t.total), 0) ELSE 0 END::BIGINT AS amount
FROM agent_campaign_activity e
JOIN t USING (agent, period)
LEFT JOIN s USING (agent, period)
