-- Commission sales of in-scope campaigns in the window (reporting date 2026-03-18).
WITH norm AS (
    SELECT *,
           upper(regexp_replace(regexp_replace(campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'),
                                '[\s\p{Z}\x{85}\x{0B}]+', ' ', 'g')) AS label
    FROM agent_commissions
    WHERE period >= 202503
)
SELECT coalesce(upper(regexp_replace(agent_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS agent,
       period::INTEGER AS period,
       CASE label WHEN 'TC TITULAR' THEN 'TDC TITULAR' WHEN 'TC ADICIONAL' THEN 'TDC ADICIONAL' ELSE label END AS campaign,
       coalesce(units, 0)::BIGINT AS units,
       coalesce(trunc(amount), 0)::BIGINT AS amount
FROM norm
WHERE label IN ('REFINANCIAMIENTO', 'AVANCE', 'TDC', 'TDC TITULAR', 'TDC ADICIONAL', 'TC TITULAR', 'TC ADICIONAL')
