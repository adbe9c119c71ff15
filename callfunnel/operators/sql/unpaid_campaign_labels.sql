-- Commission sales that no campaign in scope takes, by their campaign text (reporting date 2026-03-18).
WITH known AS (
    SELECT unnest(['AVANCE', 'AVANCE EXTERNO', 'REFINANCIAMIENTO', 'PAGO FLEXIBLE', 'TDC', 'TDC TITULAR', 'TC TITULAR',
                   'TDC ADICIONAL', 'TC ADICIONAL', 'PLAN ZERO', 'PLAN ZERO OPERA', 'PLAN ZERO PER', 'PER',
                   'SEG. DESGRAVAMEN', 'SEGUROS DESGRAVAMEN AVANCE', 'CONSUMO']) AS name
), sales AS (
    SELECT coalesce(upper(regexp_replace(regexp_replace(campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'),
                                         '[\s\p{Z}\x{85}\x{0B}]+', ' ', 'g')), '') AS label, units, amount
    FROM agent_commissions WHERE period >= 202503
), labels AS (
    SELECT label, count(*) AS rows, coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(trunc(amount)), 0)::BIGINT AS amount
    FROM sales
    WHERE label NOT IN ('REFINANCIAMIENTO', 'AVANCE', 'TDC', 'TDC TITULAR', 'TDC ADICIONAL', 'TC TITULAR', 'TC ADICIONAL')
    GROUP BY label
), nearest AS (
    SELECT label, min(row(levenshtein(label, name), name)) AS found FROM labels, known WHERE label <> '' GROUP BY label
)
SELECT label, rows, units, amount, found[2] AS nearest, found[1]::INTEGER AS distance,
       CASE found[2] WHEN 'AVANCE EXTERNO' THEN 'AVANCE' WHEN 'PAGO FLEXIBLE' THEN 'REFINANCIAMIENTO'
            WHEN 'TC TITULAR' THEN 'TDC TITULAR' WHEN 'TC ADICIONAL' THEN 'TDC ADICIONAL'
            WHEN 'PLAN ZERO' THEN 'PLAN ZERO OPERA' WHEN 'SEGUROS DESGRAVAMEN AVANCE' THEN 'SEG. DESGRAVAMEN'
            ELSE found[2] END AS campaign
FROM labels LEFT JOIN nearest USING (label)
