-- uses: top_agents activity_clean
WITH e AS (SELECT agent, sum(attempts) AS attempts, sum(contacts) AS contacts FROM activity_clean GROUP BY agent)
SELECT t.rank, t.agent, t.units, t.amount, coalesce(e.attempts, 0)::BIGINT AS attempts,
       coalesce(e.contacts, 0)::BIGINT AS contacts,
       CASE WHEN coalesce(e.attempts, 0) > 0 THEN round_even(e.contacts * 100.0 / e.attempts, 1) ELSE 0.0 END AS contact_rate
FROM top_agents t LEFT JOIN e USING (agent)
