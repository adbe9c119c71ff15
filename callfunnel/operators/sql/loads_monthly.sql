-- uses: loads_extract
SELECT period, sum(records)::BIGINT AS records FROM loads_extract WHERE period > 0 GROUP BY period
