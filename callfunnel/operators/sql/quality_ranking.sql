-- uses: quality_by_agent
SELECT period, campaign, agent, mean_score, scored,
       (dense_rank() OVER (PARTITION BY period, campaign ORDER BY mean_score DESC))::INTEGER AS rank
FROM quality_by_agent WHERE mean_score IS NOT NULL
