-- uses: fee_progress
WITH w AS (
    SELECT *, CASE WHEN f < 0.70 THEN 0.15 * (1 - f / 0.70) ELSE 0.0 END AS s,
              least(0.85, 1.2 * f) AS r
    FROM fee_progress
), w2 AS (SELECT *, greatest(0.05, 1 - r - s) AS p FROM w)
SELECT current_month, f, r / (r + p + s) AS w_run, p / (r + p + s) AS w_prior, s / (r + p + s) AS w_seasonal FROM w2
