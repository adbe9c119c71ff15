-- uses: ledger_window
WITH s AS (
    SELECT month, count(DISTINCT day)::BIGINT AS days,
           trunc(sum(av_o))::BIGINT AS av_o, trunc(sum(av_m))::BIGINT AS av_m,
           trunc(sum(seg_o))::BIGINT AS seg_o, trunc(sum(pf_o))::BIGINT AS pf_o,
           trunc(sum(pf_m))::BIGINT AS pf_m, trunc(sum(pz_o))::BIGINT AS pz_o,
           trunc(sum(per))::BIGINT AS per, trunc(sum(tc_t))::BIGINT AS tc_t,
           trunc(sum(tc_a))::BIGINT AS tc_a, trunc(sum(tc_d))::BIGINT AS tc_d
    FROM ledger_window GROUP BY month
)
SELECT *, CASE WHEN av_o <> 0 THEN round_even(seg_o * 100.0 / av_o, 1) ELSE 0.0 END AS attach_rate FROM s
