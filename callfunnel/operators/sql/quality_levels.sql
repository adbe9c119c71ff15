-- Call quality at every level, from the datasets of single levels and two more sums.
-- uses: quality_clean quality_by_cycle quality_by_agent quality_by_campaign
SELECT 'cycle' AS level, period, cycle, campaign, NULL AS agent, mean_score, scored FROM quality_by_cycle
UNION ALL SELECT 'agent', period, NULL, campaign, agent, mean_score, scored FROM quality_by_agent
UNION ALL SELECT 'campaign', period, NULL, campaign, NULL, mean_score, scored FROM quality_by_campaign
UNION ALL SELECT 'period', period, NULL, NULL, NULL, CASE WHEN count(score) > 0 THEN ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score) + CASE WHEN 2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) > count(score) OR (2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) = count(score) AND ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score)) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0 END AS mean_score, count(score)::BIGINT AS scored
FROM quality_clean GROUP BY period
UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, CASE WHEN count(score) > 0 THEN ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score) + CASE WHEN 2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) > count(score) OR (2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) = count(score) AND ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score)) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0 END AS mean_score, count(score)::BIGINT AS scored
FROM quality_clean
