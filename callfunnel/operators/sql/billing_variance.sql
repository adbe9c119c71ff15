-- uses: billing_monthly
WITH m AS (
    SELECT work_order, month, sum(provisioned)::BIGINT AS provisioned, sum(invoiced)::BIGINT AS invoiced,
           CASE WHEN TRY_CAST(substr(month, 6, 2) AS INTEGER) BETWEEN 1 AND 12
                THEN TRY_CAST(substr(month, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(month, 6, 2) AS INTEGER) - 1 END AS idx
    FROM billing_monthly GROUP BY work_order, month
)
SELECT m.work_order, m.month, m.provisioned, m.invoiced, (m.invoiced - m.provisioned)::BIGINT AS difference,
       CASE WHEN m.provisioned <> 0 THEN m.invoiced / m.provisioned END AS ratio,
       CASE WHEN p.provisioned <> 0 THEN m.provisioned / p.provisioned - 1.0 END AS growth
FROM m LEFT JOIN m p ON p.work_order = m.work_order AND p.idx = m.idx - 1
