-- uses: fee_projections
SELECT series, actual, run FROM fee_projections
