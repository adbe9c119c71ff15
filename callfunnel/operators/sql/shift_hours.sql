-- uses: activity_clean
WITH p AS (SELECT quantile_cont(shift, 0.95) AS p95 FROM activity_clean WHERE shift > 0)
SELECT p95, CASE WHEN p95 > 10000 THEN 3600000.0 WHEN p95 > 100 THEN 3600.0 ELSE 1.0 END AS divisor FROM p
