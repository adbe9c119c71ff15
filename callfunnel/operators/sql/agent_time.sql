-- uses: activity_clean shift_hours
WITH g AS (
    SELECT agent, period,
           sum(CAST(CAST(talk AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) AS talk6,
           sum(CAST(CAST(available AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) AS avail6,
           sum(CAST(CAST(aht AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) AS aht6,
           count(*) AS n,
           sum(CAST(CAST(shift AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) AS shift6,
           sum(attempts)::BIGINT AS attempts, count(DISTINCT day)::BIGINT AS days
    FROM activity_clean GROUP BY agent, period
), r AS (SELECT g.*, CAST(s.divisor AS HUGEINT) AS dv FROM g CROSS JOIN shift_hours s)
SELECT agent, period,
       ((talk6) // (10000) + CASE WHEN 2 * ((talk6) % (10000)) > (10000) OR (2 * ((talk6) % (10000)) = (10000) AND ((talk6) // (10000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS talk,
       ((avail6) // (10000) + CASE WHEN 2 * ((avail6) % (10000)) > (10000) OR (2 * ((avail6) % (10000)) = (10000) AND ((avail6) // (10000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS available,
       ((aht6) // (n * 100000) + CASE WHEN 2 * ((aht6) % (n * 100000)) > (n * 100000) OR (2 * ((aht6) % (n * 100000)) = (n * 100000) AND ((aht6) // (n * 100000)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS aht,
       ((shift6) // (dv * 100000) + CASE WHEN 2 * ((shift6) % (dv * 100000)) > (dv * 100000) OR (2 * ((shift6) % (dv * 100000)) = (dv * 100000) AND ((shift6) // (dv * 100000)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS shift_hours,
       attempts, days
FROM r
