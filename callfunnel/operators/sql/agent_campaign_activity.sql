-- uses: activity_clean
SELECT agent, period, campaign, sum(attempts)::BIGINT AS attempts, sum(contacts)::BIGINT AS contacts
FROM activity_clean GROUP BY agent, period, campaign
