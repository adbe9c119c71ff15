-- The nowcast recomputed from scratch for every date before the latest month.
-- uses: fee_series
WITH c AS (SELECT DISTINCT day AS cutoff, month FROM fee_series
           WHERE month < (SELECT max(month) FROM fee_series)),
p AS (
    SELECT c.cutoff, c.month, s.series,
           count(*) FILTER (s.month = c.month)::DOUBLE AS n,
           sum(s.value) FILTER (s.month = c.month) AS actual,
           avg(s.value) FILTER (s.month = strftime(strptime(c.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')) AS before,
           count(*) FILTER (s.month < c.month)::DOUBLE / nullif(count(DISTINCT s.month) - 1, 0) AS mean_days
    FROM c JOIN fee_series s ON s.day <= c.cutoff AND s.month <= c.month GROUP BY ALL
), f AS (
    SELECT *, n / coalesce(mean_days, 20.0) AS f, actual / n * greatest(coalesce(mean_days, 20.0), n) AS run,
           coalesce(before * greatest(coalesce(mean_days, 20.0), n), 0.0) AS prev FROM p
), w AS (
    SELECT *, CASE WHEN f < 0.70 THEN 0.15 * (1 - f / 0.70) ELSE 0.0 END AS s, least(0.85, 1.2 * f) AS r FROM f
), b AS (
    SELECT *, greatest(0.05, 1 - r - s) AS q FROM w
), o AS (SELECT series, month, sum(value) AS total FROM fee_series GROUP BY ALL),
x AS (
    SELECT cutoff, month, series, round_even(f, 4) AS fraction,
           round_even(greatest(((r + s) * run + q * prev) / (r + q + s), actual), 0)::BIGINT AS projection,
           round_even(run, 0)::BIGINT AS run, round_even(prev, 0)::BIGINT AS prior,
           round_even(total, 0)::BIGINT AS outcome
    FROM b JOIN o USING (series, month)
)
SELECT *, projection / nullif(outcome, 0) - 1 AS error, run / nullif(outcome, 0) - 1 AS run_error,
       prior / nullif(outcome, 0) - 1 AS prior_error FROM x
