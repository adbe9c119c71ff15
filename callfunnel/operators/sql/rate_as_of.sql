-- uses: rates_from_payloads
WITH days AS (SELECT DISTINCT requested_day AS day FROM rate_responses),
p AS (
    SELECT d.day, r.rate, r.rate_day,
           row_number() OVER (PARTITION BY d.day ORDER BY r.rate_day DESC, r.received_at DESC, r.response_id DESC) AS rn
    FROM days d JOIN rates_from_payloads r
      ON r.feed = 'primary' AND r.rate_day BETWEEN d.day - 7 AND d.day AND r.rate > 10000 AND r.rate < 200000
), s AS (
    SELECT d.day, r.rate, r.rate_day,
           row_number() OVER (PARTITION BY d.day ORDER BY r.rate_day DESC, r.received_at DESC, r.response_id DESC) AS rn
    FROM days d JOIN rates_from_payloads r
      ON r.feed = 'secondary' AND r.rate IS NOT NULL AND r.rate_day <= d.day
)
SELECT d.day,
       CASE WHEN p.day IS NOT NULL THEN p.rate ELSE s.rate END AS rate,
       CASE WHEN p.day IS NOT NULL THEN p.rate_day ELSE s.rate_day END AS rate_day,
       CASE WHEN p.day IS NOT NULL THEN 'primary' ELSE 'secondary' END AS source
FROM days d
LEFT JOIN p ON p.day = d.day AND p.rn = 1
LEFT JOIN s ON s.day = d.day AND s.rn = 1
WHERE p.day IS NOT NULL OR s.day IS NOT NULL
