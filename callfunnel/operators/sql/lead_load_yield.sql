-- What each batch of loaded leads brought until its product's next batch.
-- uses: activity_clean loads_extract
WITH batches AS (
    SELECT l.product_id::INTEGER AS product_id, l.loaded_at::DATE AS loaded_on,
           CASE WHEN l.product_id IN (785, 784, 740, 499) THEN 'TDC TITULAR'
                WHEN l.product_id IN (444) THEN 'TDC ADICIONAL'
                WHEN l.product_id IN (569, 761, 762, 589, 760, 588) THEN 'REFINANCIAMIENTO'
                WHEN l.product_id IN (585, 325, 333) THEN 'AVANCE' END AS campaign,
           count(*) AS files, sum(coalesce(l.records, 0))::BIGINT AS records
    FROM lead_loads l
    WHERE l.load_id IN (SELECT load_id FROM loads_extract)
    GROUP BY ALL
), spans AS (
    SELECT *, lead(loaded_on) OVER (PARTITION BY product_id ORDER BY loaded_on) AS next_on
    FROM batches WHERE campaign IS NOT NULL
)
SELECT s.product_id, s.loaded_on, s.campaign, s.files, s.records, s.next_on,
       coalesce(sum(a.attempts), 0)::BIGINT AS attempts, coalesce(sum(a.contacts), 0)::BIGINT AS contacts,
       coalesce(sum(a.commitments), 0)::BIGINT AS commitments, coalesce(sum(a.amount), 0)::BIGINT AS amount,
       CASE WHEN s.records <> 0 THEN coalesce(sum(a.commitments), 0) / s.records END AS commitments_per_record
FROM spans s
LEFT JOIN activity_clean a
  ON a.product_id = s.product_id AND a.day >= s.loaded_on AND (s.next_on IS NULL OR a.day < s.next_on)
GROUP BY s.product_id, s.loaded_on, s.campaign, s.files, s.records, s.next_on
