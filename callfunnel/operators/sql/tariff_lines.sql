-- uses: ledger_conform
WITH s AS (
    SELECT month, trunc(sum(av_o))::BIGINT AS av_o, trunc(sum(seg_o))::BIGINT AS seg_o, trunc(sum(pf_o))::BIGINT AS pf_o,
           trunc(sum(pz_o))::BIGINT AS pz_o, trunc(sum(per))::BIGINT AS per, trunc(sum(tc_t))::BIGINT AS tc_t,
           trunc(sum(tc_a))::BIGINT AS tc_a, trunc(sum(tc_d))::BIGINT AS tc_d, trunc(sum(tsys))::BIGINT AS tsys
    FROM ledger_conform GROUP BY month
), l AS (
    SELECT month, 'AVANCE' AS product, av_o AS ops, 15438.801056 AS tariff FROM s
    UNION ALL SELECT month, 'SEG. DESGRAVAMEN', seg_o, 12973.7824 FROM s
    UNION ALL SELECT month, 'REFINANCIAMIENTO', pf_o, 15197.5697895 FROM s
    UNION ALL SELECT month, 'PLAN ZERO OPERA', pz_o, 24123.12665 FROM s
    UNION ALL SELECT month, 'PLAN ZERO PER', per, 38597.00264 FROM s
    UNION ALL SELECT month, 'TDC TITULAR', tc_t, 28947.75198 FROM s
    UNION ALL SELECT month, 'TDC ADICIONAL', tc_a, 33772.37731 FROM s
    UNION ALL SELECT month, 'TC DIGITAL', tc_d, 33772.37731 FROM s
    UNION ALL SELECT month, 'TC TSYS', tsys, 0.0 FROM s
)
SELECT month, product, ops, CAST(tariff AS DOUBLE) AS tariff, round_even(ops * CAST(tariff AS DOUBLE), 0)::BIGINT AS fee FROM l
