-- uses: indexed_fees_daily
WITH m AS (
    SELECT month, count(*)::BIGINT AS days, sum(pf_o) AS pf_o, sum(pf_m) AS pf_m, sum(av_o) AS av_o, sum(av_m) AS av_m,
           round_even(sum(fee_pf), 0)::BIGINT AS fee_pf, round_even(sum(fee_av), 0)::BIGINT AS fee_av,
           round_even(sum(fee_total), 0)::BIGINT AS fee_total
    FROM indexed_fees_daily GROUP BY month
)
SELECT *, month = max(month) OVER () AS is_current FROM m
