-- uses: indexed_fees_daily
SELECT 'pf' AS series, day, month, fee_pf AS value FROM indexed_fees_daily
UNION ALL SELECT 'av', day, month, fee_av FROM indexed_fees_daily
UNION ALL SELECT 'tot', day, month, fee_total FROM indexed_fees_daily
