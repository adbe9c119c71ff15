-- uses: funnel_monthly ledger_monthly
SELECT f.period, f.campaign, f.attempts, f.contacts, f.commitments,
       CASE f.campaign WHEN 'AVANCE' THEN l.av_o WHEN 'REFINANCIAMIENTO' THEN l.pf_o
                       WHEN 'TDC TITULAR' THEN l.tc_t WHEN 'TDC ADICIONAL' THEN l.tc_a END::BIGINT AS client_operations,
       CASE WHEN f.attempts <> 0 THEN f.contacts / f.attempts END AS contact_rate,
       CASE WHEN f.contacts <> 0 THEN f.commitments / f.contacts END AS commitment_rate,
       CASE WHEN f.commitments <> 0 THEN
            (CASE f.campaign WHEN 'AVANCE' THEN l.av_o WHEN 'REFINANCIAMIENTO' THEN l.pf_o
                             WHEN 'TDC TITULAR' THEN l.tc_t WHEN 'TDC ADICIONAL' THEN l.tc_a END) / f.commitments END AS realisation
FROM funnel_monthly f
LEFT JOIN ledger_monthly l ON l.month = substr(CAST(f.period AS VARCHAR), 1, 4) || '-' || substr(CAST(f.period AS VARCHAR), 5, 2)
