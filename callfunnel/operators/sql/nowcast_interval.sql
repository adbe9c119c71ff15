-- Ranges from the errors that the nowcast made at the same date of earlier months.
-- uses: nowcast_backtest billing_nowcast fee_series
WITH d AS (
    SELECT series, month, day, row_number() OVER w AS k, sum(value) OVER w AS actual
    FROM fee_series WINDOW w AS (PARTITION BY series, month ORDER BY day)
), r AS (
    SELECT cutoff, month, series, projection, outcome FROM nowcast_backtest
    UNION ALL SELECT (SELECT max(day) FROM fee_series), month, series, projection, NULL FROM billing_nowcast
), e AS (
    SELECT r.*, d.k, d.actual,
           CASE WHEN projection <> 0 AND strftime(strptime(r.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
                IN (SELECT month FROM fee_series) THEN abs(outcome / projection - 1) END AS miss
    FROM r JOIN d ON d.series = r.series AND d.day = r.cutoff
), m AS (
    SELECT e.cutoff, e.series, list_sort(list(p.miss)) AS misses, count(p.miss) AS past
    FROM e JOIN e p ON p.series = e.series AND p.k = e.k AND p.month < e.month AND p.miss IS NOT NULL GROUP BY ALL
), b AS (
    SELECT e.*, CASE WHEN past >= 9 THEN misses[((90 * (past + 1) + 99) // 100)::INTEGER] END AS margin
    FROM e LEFT JOIN m USING (cutoff, series)
), x AS (
    SELECT cutoff, month, series, projection, margin, outcome,
           CASE WHEN margin IS NOT NULL THEN greatest(round_even(projection * (1 - margin), 0), round_even(actual, 0))::BIGINT END AS low,
           CASE WHEN margin IS NOT NULL THEN greatest(round_even(projection * (1 + margin), 0), round_even(actual, 0))::BIGINT END AS high
    FROM b
)
SELECT *, outcome BETWEEN low AND high AS covered FROM x
