-- uses: tariff_lines ledger_conform
WITH d AS (SELECT month, count(DISTINCT day)::BIGINT AS days FROM ledger_conform GROUP BY month),
     o AS (SELECT * FROM (VALUES ('AVANCE', 0), ('SEG. DESGRAVAMEN', 1), ('REFINANCIAMIENTO', 2), ('PLAN ZERO OPERA', 3),
                                 ('PLAN ZERO PER', 4), ('TDC TITULAR', 5), ('TDC ADICIONAL', 6), ('TC DIGITAL', 7),
                                 ('TC TSYS', 8)) t(product, ordinal))
SELECT t.month, any_value(d.days) AS days,
       round_even(sum(t.ops * t.tariff), 0)::BIGINT AS subtotal,
       18000000::BIGINT AS fixed_charges,
       round_even(sum(t.ops * t.tariff) + 18000000.0, 0)::BIGINT AS total,
       list({'product': t.product, 'ops': t.ops, 'fee': t.fee} ORDER BY o.ordinal) AS lines
FROM tariff_lines t JOIN o USING (product) LEFT JOIN d USING (month)
GROUP BY t.month
