-- uses: loads_monthly funnel_monthly
SELECT l.period, l.records, coalesce(f.attempts, 0)::BIGINT AS attempts
FROM loads_monthly l
LEFT JOIN (SELECT period, sum(attempts) AS attempts FROM funnel_monthly GROUP BY period) f USING (period)
