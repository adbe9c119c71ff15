-- uses: billing_vs_activity ledger_monthly
SELECT b.*,
       coalesce(CASE b.product WHEN 'AVANCE' THEN l.av_o WHEN 'REFINANCIAMIENTO' THEN l.pf_o
                     WHEN 'TDC TITULAR' THEN l.tc_t WHEN 'TDC ADICIONAL' THEN l.tc_a
                     WHEN 'PLAN ZERO PER' THEN l.pz_o END, 0)::BIGINT AS client_operations,
       coalesce(CASE b.product WHEN 'AVANCE' THEN l.av_m WHEN 'REFINANCIAMIENTO' THEN l.pf_m
                     WHEN 'TDC TITULAR' THEN l.tc_t WHEN 'TDC ADICIONAL' THEN l.tc_a
                     WHEN 'PLAN ZERO PER' THEN l.per END, 0)::BIGINT AS client_amount
FROM billing_vs_activity b LEFT JOIN ledger_monthly l USING (month)
