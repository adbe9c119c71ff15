-- uses: agent_monthly quality_clean
WITH q AS (SELECT upper(regexp_replace(agent, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS agent, period, campaign,
                  count(score) AS scored, sum(CAST(score * 100 AS HUGEINT)) * 100 AS s FROM quality_clean GROUP BY ALL)
SELECT agent, period, campaign, coalesce(attempts, 0)::BIGINT AS attempts, coalesce(contacts, 0)::BIGINT AS contacts,
       coalesce(units, 0)::BIGINT AS units, coalesce(amount, 0)::BIGINT AS amount,
       CASE WHEN scored > 0 THEN (s // scored + CASE WHEN 2 * (s % scored) > scored
            OR (2 * (s % scored) = scored AND (s // scored) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0 END AS mean_score,
       coalesce(scored, 0)::BIGINT AS scored
FROM agent_monthly FULL JOIN q USING (agent, period, campaign)
