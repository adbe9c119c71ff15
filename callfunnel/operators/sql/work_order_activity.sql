-- uses: activity_clean
SELECT work_order, substr(CAST(period AS VARCHAR), 1, 4) || '-' || substr(CAST(period AS VARCHAR), 5, 2) AS month,
       sum(attempts)::BIGINT AS attempts, sum(contacts)::BIGINT AS contacts,
       sum(commitments)::BIGINT AS commitments, sum(amount)::BIGINT AS amount,
       count(DISTINCT agent)::BIGINT AS agents
FROM activity_clean GROUP BY ALL
