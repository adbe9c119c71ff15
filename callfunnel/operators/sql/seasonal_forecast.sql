-- uses: fee_series fee_progress fee_projections
WITH closed AS (
    SELECT s.series, s.month, sum(s.value) AS y,
           CAST(substr(s.month, 1, 4) AS INTEGER) * 12 + CAST(substr(s.month, 6, 2) AS INTEGER) - 1 AS k
    FROM fee_series s CROSS JOIN fee_progress p WHERE s.month < p.current_month GROUP BY s.series, s.month
), fit AS (
    SELECT series, count(*) AS nm, regr_slope(y, k) AS slope, regr_intercept(y, k) AS icpt, max(k) AS last_k
    FROM closed GROUP BY series
), res AS (
    SELECT c.series, c.k, c.y - (f.icpt + f.slope * c.k) AS res, CASE WHEN f.icpt + f.slope * c.k <> 0 THEN c.y / (f.icpt + f.slope * c.k) END AS ratio
    FROM closed c JOIN fit f USING (series)
), sd AS (SELECT series, stddev_pop(res) AS sd FROM res GROUP BY series),
fac AS (SELECT series, k % 12 AS moy, avg(ratio) AS factor FROM res GROUP BY series, k % 12),
m AS (
    SELECT j.series, j.run,
           coalesce(f.nm >= 2 AND f.last_k = p.cidx - 1, false) AS used,
           (f.icpt + f.slope * p.cidx) * CASE WHEN f.nm >= 24 THEN coalesce(fac.factor, 1.0) ELSE 1.0 END AS point,
           1.645 * sd.sd AS half
    FROM fee_projections j CROSS JOIN fee_progress p
    LEFT JOIN fit f USING (series) LEFT JOIN sd USING (series)
    LEFT JOIN fac ON fac.series = j.series AND fac.moy = p.cidx % 12
)
SELECT series, used AS model_used,
       CASE WHEN used THEN (CASE WHEN run > 0 THEN least(point, 1.25 * run) ELSE point END) ELSE run END AS point,
       CASE WHEN used THEN point - half ELSE run END AS low,
       CASE WHEN used THEN point + half ELSE run END AS high
FROM m
