-- uses: quality_clean
SELECT agent, period, campaign, CASE WHEN count(score) > 0 THEN ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score) + CASE WHEN 2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) > count(score) OR (2 * ((sum(CAST(score * 100 AS HUGEINT)) * 100) % count(score)) = count(score) AND ((sum(CAST(score * 100 AS HUGEINT)) * 100) // count(score)) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0 END AS mean_score, count(score)::BIGINT AS scored
FROM quality_clean GROUP BY agent, period, campaign
