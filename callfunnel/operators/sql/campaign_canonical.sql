WITH r AS (SELECT campaign AS raw, count(*)::BIGINT AS rows FROM agent_commissions WHERE campaign IS NOT NULL GROUP BY campaign),
     n AS (SELECT raw, rows,
                  upper(regexp_replace(regexp_replace(replace(raw, chr(160), ' '), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'),
                                       '[\s\p{Z}\x{85}\x{0B}]+', ' ', 'g')) AS label
           FROM r)
SELECT raw,
       CASE label WHEN 'AVANCE EXTERNO' THEN 'AVANCE' WHEN 'PAGO FLEXIBLE' THEN 'REFINANCIAMIENTO'
                  WHEN 'TC TITULAR' THEN 'TDC TITULAR' WHEN 'TC ADICIONAL' THEN 'TDC ADICIONAL'
                  WHEN 'PLAN ZERO' THEN 'PLAN ZERO OPERA' WHEN 'SEGUROS DESGRAVAMEN AVANCE' THEN 'SEG. DESGRAVAMEN'
                  ELSE label END AS canonical,
       rows
FROM n
