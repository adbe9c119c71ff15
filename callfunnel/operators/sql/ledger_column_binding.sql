-- Bind each ledger role to the first column whose normalised header holds its tokens.
WITH cols AS (
    SELECT column_name, row_number() OVER () AS pos,
           upper(trim(replace(replace(column_name, '_', ' '), chr(160), ' '))) AS h
    FROM (DESCRIBE client_ledger)
), rules(role, t1, t2, ex, a1, a2) AS (
    VALUES ('av_o', 'NRO', NULL, 'SEGUROS', 'AVANCE EXTERNO', 'NRO'),
           ('av_m', 'AVANCE', 'MONTO', 'SEGUROS', 'AVANCE EXTERNO', 'MONTO'),
           ('seg_o', 'SEGUROS', 'NRO', NULL, 'DESGRAVAMEN', 'NRO'),
           ('pf_o', 'PAGO FLEXIBLE', 'NRO', NULL, 'REFINANCIAMIENTO', 'NRO'),
           ('pf_m', 'PAGO FLEXIBLE', 'MONTO', NULL, 'REFINANCIAMIENTO', 'MONTO'),
           ('pz_o', 'PLAN ZERO', 'NRO', NULL, NULL, NULL),
           ('per', 'PER', 'NRO', NULL, NULL, NULL),
           ('tc_t', 'TDC', 'TITULAR', NULL, 'TC', 'TITULAR'),
           ('tc_a', 'TDC', 'ADICIONAL', NULL, 'TC', 'ADICIONAL'),
           ('tc_d', 'TDC', 'DIGITAL', NULL, 'TC', 'DIGITAL'),
           ('tsys', 'TC', 'TSYS', NULL, NULL, NULL)
)
SELECT r.role,
       coalesce(
           (SELECT c.column_name FROM cols c
             WHERE contains(c.h, r.t1) AND (r.t2 IS NULL OR contains(c.h, r.t2))
               AND (r.ex IS NULL OR NOT contains(c.h, r.ex))
             ORDER BY c.pos LIMIT 1),
           (SELECT c.column_name FROM cols c
             WHERE r.a1 IS NOT NULL AND contains(c.h, r.a1) AND contains(c.h, r.a2)
             ORDER BY c.pos LIMIT 1)) AS column_name
FROM rules r
