-- uses: ledger_conform rate_as_of
WITH r AS (SELECT rate FROM rate_as_of WHERE day = DATE '2026-03-18'),
     d AS (SELECT day, sum(pf_o) AS pf_o, sum(pf_m) AS pf_m, sum(av_o) AS av_o, sum(av_m) AS av_m
           FROM ledger_conform GROUP BY day)
SELECT day, strftime(day, '%Y-%m') AS month, pf_o, pf_m, av_o, av_m,
       pf_o * 0.315 * rate + pf_m * 0.01 AS fee_pf,
       av_o * 0.32 * rate + av_m * 0.0125 AS fee_av,
       (pf_o * 0.315 * rate + pf_m * 0.01) + (av_o * 0.32 * rate + av_m * 0.0125) AS fee_total
FROM d CROSS JOIN r
