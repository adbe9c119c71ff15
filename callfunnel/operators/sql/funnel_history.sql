-- The funnel of each period and campaign as known on every date on which rows arrived.
-- uses: activity_with_arrival
WITH d AS (SELECT DISTINCT period, campaign, known_on FROM activity_with_arrival),
     t AS (SELECT period, campaign, sum(attempts) AS known_now FROM activity_with_arrival GROUP BY ALL)
SELECT d.period, d.campaign, d.known_on, sum(a.attempts)::BIGINT AS attempts, sum(a.contacts)::BIGINT AS contacts,
       sum(a.commitments)::BIGINT AS commitments, sum(a.amount)::BIGINT AS amount,
       count(*) FILTER (a.known_on = d.known_on) AS arrived,
       sum(a.attempts) / nullif(max(t.known_now), 0)::DOUBLE AS completeness
FROM d JOIN activity_with_arrival a ON a.period = d.period AND a.campaign = d.campaign AND a.known_on <= d.known_on
JOIN t ON t.period = d.period AND t.campaign = d.campaign
GROUP BY d.period, d.campaign, d.known_on
