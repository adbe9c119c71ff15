-- uses: funnel_daily
SELECT day, campaign, kpi, value, day(day) AS dom, year(day) * 12 + month(day) - 1 AS idx
FROM (
    SELECT day, campaign, 'attempts' AS kpi, attempts AS value FROM funnel_daily
    UNION ALL SELECT day, campaign, 'contacts', contacts FROM funnel_daily
    UNION ALL SELECT day, campaign, 'commitments', commitments FROM funnel_daily
    UNION ALL SELECT day, campaign, 'amount', amount FROM funnel_daily
)
