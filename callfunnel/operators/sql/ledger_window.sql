-- uses: ledger_conform
SELECT * FROM ledger_conform WHERE day >= DATE '2025-03-01'
