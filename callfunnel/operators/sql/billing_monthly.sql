-- uses: billing_conform
SELECT work_order, month, portfolio, trunc(sum(provisioned))::BIGINT AS provisioned,
       trunc(sum(invoiced))::BIGINT AS invoiced
FROM billing_conform WHERE portfolio IS NOT NULL GROUP BY work_order, month, portfolio
