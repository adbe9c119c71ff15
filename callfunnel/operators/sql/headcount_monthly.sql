-- uses: headcount_daily
SELECT period, round_even(avg(agents), 1) AS avg_agents, max(agents)::BIGINT AS max_agents,
       count(DISTINCT day)::BIGINT AS days
FROM headcount_daily GROUP BY period
