-- uses: funnel_conversion
WITH l AS (
    SELECT period, campaign, kpi, value, (period // 100) * 12 + period % 100 - 1 AS idx
    FROM (
        SELECT period, campaign, 'contact_rate' AS kpi, contact_rate AS value FROM funnel_conversion
        UNION ALL SELECT period, campaign, 'commitment_rate', commitment_rate FROM funnel_conversion
        UNION ALL SELECT period, campaign, 'realisation', realisation FROM funnel_conversion
    ) WHERE value IS NOT NULL
), b AS (
    SELECT c.period, c.campaign, c.kpi, c.value, avg(p.value) AS baseline
    FROM l c JOIN l p ON p.campaign = c.campaign AND p.kpi = c.kpi AND p.idx BETWEEN c.idx - 3 AND c.idx - 1
    GROUP BY c.period, c.campaign, c.kpi, c.value
)
SELECT period, campaign, kpi, value, baseline FROM b WHERE value < 0.9 * baseline
