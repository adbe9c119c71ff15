-- uses: activity_clean
SELECT period, campaign, sum(attempts)::BIGINT AS attempts, sum(contacts)::BIGINT AS contacts,
       sum(commitments)::BIGINT AS commitments, sum(amount)::BIGINT AS amount
FROM activity_clean GROUP BY period, campaign
