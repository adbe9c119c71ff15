-- uses: daily_long
SELECT c.day, c.campaign, c.kpi, c.value,
       max(CASE WHEN p.idx = c.idx - 1 THEN p.value END) AS previous,
       avg(p.value) AS avg3
FROM daily_long c
LEFT JOIN daily_long p ON p.campaign = c.campaign AND p.kpi = c.kpi AND p.dom = c.dom
                      AND p.idx BETWEEN c.idx - 3 AND c.idx - 1
GROUP BY c.day, c.campaign, c.kpi, c.value
