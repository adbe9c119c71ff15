-- uses: sales_allocation orphan_sales
SELECT * FROM sales_allocation UNION ALL SELECT * FROM orphan_sales
