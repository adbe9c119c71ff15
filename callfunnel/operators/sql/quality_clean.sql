-- Evaluated calls of campaign products in the window, period from the call time.
SELECT review_id, agent_user AS agent,
       (year(handled_at) * 100 + month(handled_at))::INTEGER AS period,
       cycle,
       CASE WHEN product_id IN (785, 784, 740, 499) THEN 'TDC TITULAR'
            WHEN product_id IN (444) THEN 'TDC ADICIONAL'
            WHEN product_id IN (569, 761, 762, 589, 760, 588) THEN 'REFINANCIAMIENTO'
            WHEN product_id IN (585, 325, 333) THEN 'AVANCE' END AS campaign,
       score
FROM quality_reviews
WHERE month >= 202503 AND handled_at IS NOT NULL
  AND product_id IN (785, 784, 740, 499, 444, 569, 761, 762, 589, 760, 588, 585, 325, 333)
