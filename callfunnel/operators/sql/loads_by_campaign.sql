-- uses: loads_extract funnel_monthly
WITH l AS (
    SELECT period,
           CASE WHEN product_id IN (785, 784, 740, 499) THEN 'TDC TITULAR'
                WHEN product_id IN (444) THEN 'TDC ADICIONAL'
                WHEN product_id IN (569, 761, 762, 589, 760, 588) THEN 'REFINANCIAMIENTO'
                WHEN product_id IN (585, 325, 333) THEN 'AVANCE' END AS campaign,
           records
    FROM loads_extract
), g AS (
    SELECT period, campaign, sum(records)::BIGINT AS records
    FROM l WHERE campaign IS NOT NULL AND period > 0 GROUP BY period, campaign
)
SELECT g.period, g.campaign, g.records, coalesce(f.attempts, 0)::BIGINT AS attempts,
       CASE WHEN g.records <> 0 THEN coalesce(f.attempts, 0) / g.records END AS attempts_per_record
FROM g LEFT JOIN funnel_monthly f USING (period, campaign)
