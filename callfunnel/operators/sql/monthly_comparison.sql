-- uses: funnel_long
SELECT c.period, c.campaign, c.kpi, c.value,
       (SELECT p.value FROM funnel_long p WHERE p.campaign = c.campaign AND p.kpi = c.kpi AND p.idx = c.idx - 1) AS previous,
       (SELECT avg(p.value) FROM funnel_long p WHERE p.campaign = c.campaign AND p.kpi = c.kpi
          AND p.idx BETWEEN c.idx - 3 AND c.idx - 1) AS avg3
FROM funnel_long c
