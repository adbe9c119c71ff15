-- uses: billing_reconciliation
WITH m AS (
    SELECT work_order, month, CAST(sum(provisioned) AS DOUBLE) AS billing, max(product) AS product,
           CAST(max(commitments) AS DOUBLE) AS own, CAST(max(client_operations) AS DOUBLE) AS client
    FROM billing_reconciliation GROUP BY work_order, month
)
SELECT product, count(*)::BIGINT AS months,
       CASE WHEN count(*) >= 2 AND stddev_pop(own) > 0 AND stddev_pop(client) > 0 THEN corr(own, client) END AS corr_own_client,
       CASE WHEN count(*) >= 2 AND stddev_pop(own) > 0 AND stddev_pop(billing) > 0 THEN corr(own, billing) END AS corr_own_billing,
       CASE WHEN count(*) >= 2 AND stddev_pop(client) > 0 AND stddev_pop(billing) > 0 THEN corr(client, billing) END AS corr_client_billing
FROM m GROUP BY product
