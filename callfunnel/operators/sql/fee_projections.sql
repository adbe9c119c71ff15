-- uses: fee_series fee_progress
SELECT s.series, p.current_month, p.n, p.big_d, p.f,
       sum(CASE WHEN s.month = p.current_month THEN s.value END) AS actual,
       avg(CASE WHEN s.month = p.current_month THEN s.value END) * greatest(p.big_d, p.n) AS run,
       coalesce(avg(CASE WHEN s.month = p.previous_month THEN s.value END) * greatest(p.big_d, p.n), 0.0) AS prev
FROM fee_series s CROSS JOIN fee_progress p
GROUP BY s.series, p.current_month, p.n, p.big_d, p.f
