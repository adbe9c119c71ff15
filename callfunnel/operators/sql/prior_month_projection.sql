-- uses: fee_projections
SELECT series, prev FROM fee_projections
