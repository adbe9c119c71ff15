-- uses: billing_monthly work_order_dim
SELECT b.work_order, b.month, b.portfolio,
       coalesce(d.product, 'OT_' || CAST(b.work_order AS VARCHAR)) AS product,
       CASE WHEN trim(b.portfolio) = '' THEN coalesce(d.product, 'OT_' || CAST(b.work_order AS VARCHAR))
            ELSE trim(b.portfolio) END || ' | OT ' || CAST(b.work_order AS VARCHAR) AS label,
       b.provisioned, b.invoiced
FROM billing_monthly b LEFT JOIN work_order_dim d USING (work_order)
