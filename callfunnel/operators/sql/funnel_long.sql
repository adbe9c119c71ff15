-- uses: funnel_monthly
SELECT period, campaign, 'attempts' AS kpi, attempts AS value, (period // 100) * 12 + period % 100 - 1 AS idx FROM funnel_monthly
UNION ALL SELECT period, campaign, 'contacts', contacts, (period // 100) * 12 + period % 100 - 1 FROM funnel_monthly
UNION ALL SELECT period, campaign, 'commitments', commitments, (period // 100) * 12 + period % 100 - 1 FROM funnel_monthly
UNION ALL SELECT period, campaign, 'amount', amount, (period // 100) * 12 + period % 100 - 1 FROM funnel_monthly
