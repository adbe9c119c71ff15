-- uses: ledger_monthly
WITH l AS (
    SELECT month, 'AVANCE' AS product, av_o AS operations FROM ledger_monthly
    UNION ALL SELECT month, 'SEG. DESGRAVAMEN', seg_o FROM ledger_monthly
    UNION ALL SELECT month, 'REFINANCIAMIENTO', pf_o FROM ledger_monthly
    UNION ALL SELECT month, 'PLAN ZERO OPERA', pz_o FROM ledger_monthly
    UNION ALL SELECT month, 'PLAN ZERO PER', per FROM ledger_monthly
    UNION ALL SELECT month, 'TDC TITULAR', tc_t FROM ledger_monthly
    UNION ALL SELECT month, 'TDC ADICIONAL', tc_a FROM ledger_monthly
    UNION ALL SELECT month, 'TC DIGITAL', tc_d FROM ledger_monthly
)
SELECT month, product, operations::BIGINT AS operations,
       CASE WHEN sum(operations) OVER (PARTITION BY month) <> 0
            THEN operations / sum(operations) OVER (PARTITION BY month) END AS share
FROM l
