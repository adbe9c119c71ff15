-- uses: indexed_fees_daily
WITH m AS (SELECT month, count(*) AS days FROM indexed_fees_daily GROUP BY month),
     c AS (SELECT max(month) AS cm FROM m)
SELECT c.cm AS current_month,
       CAST((SELECT days FROM m WHERE month = c.cm) AS DOUBLE) AS n,
       coalesce((SELECT avg(days) FROM m WHERE month < c.cm), 20.0) AS big_d,
       CAST((SELECT days FROM m WHERE month = c.cm) AS DOUBLE) / coalesce((SELECT avg(days) FROM m WHERE month < c.cm), 20.0) AS f,
       strftime(strptime(c.cm || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS previous_month,
       CAST(substr(c.cm, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cm, 6, 2) AS INTEGER) - 1 AS cidx
FROM c WHERE c.cm IS NOT NULL
