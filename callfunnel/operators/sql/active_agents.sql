-- Distinct agents of each span of days, counted from the rows themselves.
-- uses: activity_clean
WITH a AS (SELECT DISTINCT day, agent, unnest([campaign, 'TODAS']) AS campaign FROM activity_clean WHERE day IS NOT NULL),
d AS (SELECT DISTINCT day AS upto FROM a), s AS (SELECT unnest([7, 28, 91]) AS span)
SELECT upto AS day, span, campaign, count(DISTINCT agent) AS agents
FROM d CROSS JOIN s JOIN a ON a.day <= upto AND a.day > upto - span
GROUP BY ALL
