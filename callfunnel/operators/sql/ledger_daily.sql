-- uses: ledger_window
WITH s AS (
    SELECT day, month, office_code,
           trunc(av_o)::BIGINT AS av_o, trunc(av_m)::BIGINT AS av_m, trunc(seg_o)::BIGINT AS seg_o,
           trunc(pf_o)::BIGINT AS pf_o, trunc(pf_m)::BIGINT AS pf_m, trunc(pz_o)::BIGINT AS pz_o,
           trunc(per)::BIGINT AS per, trunc(tc_t)::BIGINT AS tc_t, trunc(tc_a)::BIGINT AS tc_a,
           trunc(tc_d)::BIGINT AS tc_d
    FROM ledger_window
)
SELECT *, CASE WHEN av_o <> 0 THEN round_even(seg_o * 100.0 / av_o, 1) ELSE 0.0 END AS attach_rate FROM s
