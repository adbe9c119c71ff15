-- The bank's billing lines of known work orders with a service month in the window.
WITH parsed AS (
    SELECT *,
           TRY_CAST(NULLIF(regexp_extract(regexp_replace(service_month, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'),
                                          '^([0-9]+)', 1), '') AS INTEGER) AS m
    FROM billing_lines
)
SELECT line_id, work_order,
       CAST(service_year AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS month,
       regexp_replace(portfolio, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS portfolio,
       coalesce(provisioned, 0.0) AS provisioned,
       coalesce(invoiced, 0.0) AS invoiced
FROM parsed
WHERE m > 0 AND service_year > 0
  AND CAST(service_year AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') >= '2025-03'
  AND work_order IN (1320030, 1220056, 1220055, 1220007, 1220005)
  AND contains(upper(client_name), 'AURORA')
