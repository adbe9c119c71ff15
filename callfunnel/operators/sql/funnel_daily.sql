-- uses: activity_clean
SELECT day, campaign, sum(attempts)::BIGINT AS attempts, sum(contacts)::BIGINT AS contacts,
       sum(commitments)::BIGINT AS commitments, sum(amount)::BIGINT AS amount
FROM activity_clean WHERE day IS NOT NULL GROUP BY day, campaign
