-- uses: agent_time agent_monthly quality_clean
WITH s AS (SELECT agent, period, sum(attempts) AS attempts, sum(contacts) AS contacts, sum(units) AS units,
                  sum(amount) AS amount FROM agent_monthly GROUP BY agent, period),
     q AS (SELECT upper(regexp_replace(agent, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS agent, period,
                  CASE WHEN count(score) > 0 THEN ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score) + CASE WHEN 2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) > count(score) OR (2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) = count(score) AND ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score)) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0 END AS m, count(score) AS scored
           FROM quality_clean GROUP BY 1, 2)
SELECT t.agent, t.period, coalesce(s.attempts, 0)::BIGINT AS attempts, coalesce(s.contacts, 0)::BIGINT AS contacts,
       coalesce(s.units, 0)::BIGINT AS units, coalesce(s.amount, 0)::BIGINT AS amount,
       t.talk, t.shift_hours, t.days, q.m AS mean_score, coalesce(q.scored, 0)::BIGINT AS scored
FROM agent_time t LEFT JOIN s USING (agent, period) LEFT JOIN q USING (agent, period)
