-- Tariff lines against the same lines from the latest report of each date and office.
-- uses: tariff_lines
WITH latest AS (
    SELECT * FROM client_ledger WHERE day IS NOT NULL
    QUALIFY reported_at = max(reported_at) OVER (PARTITION BY CAST(day AS DATE), office_code)
), once AS (
    SELECT CAST(day AS DATE) AS d,
           max(coalesce(CASE WHEN isnan(avance_externo_nro_op) THEN NULL ELSE avance_externo_nro_op END, 0.0)) AS av_o,
           max(coalesce(CASE WHEN isnan(seguros_desgravamen_avance_nro_op) THEN NULL ELSE seguros_desgravamen_avance_nro_op END, 0.0)) AS seg_o,
           max(coalesce(CASE WHEN isnan(pago_flexible_nro_op) THEN NULL ELSE pago_flexible_nro_op END, 0.0)) AS pf_o,
           max(coalesce(CASE WHEN isnan(plan_zero_nro_op) THEN NULL ELSE plan_zero_nro_op END, 0.0)) AS pz_o,
           max(coalesce(CASE WHEN isnan(per_nro_op) THEN NULL ELSE per_nro_op END, 0.0)) AS per,
           max(coalesce(CASE WHEN isnan(tc_titular) THEN NULL ELSE tc_titular END, 0.0)) AS tc_t,
           max(coalesce(CASE WHEN isnan(tc_adicional) THEN NULL ELSE tc_adicional END, 0.0)) AS tc_a,
           max(coalesce(CASE WHEN isnan(tc_digital) THEN NULL ELSE tc_digital END, 0.0)) AS tc_d,
           max(coalesce(CASE WHEN isnan(tc_tsys) THEN NULL ELSE tc_tsys END, 0.0)) AS tsys
    FROM latest GROUP BY CAST(day AS DATE), office_code
), months AS (
    SELECT strftime(d, '%Y-%m') AS month, 'AVANCE' AS product, trunc(sum(av_o))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'SEG. DESGRAVAMEN' AS product, trunc(sum(seg_o))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'REFINANCIAMIENTO' AS product, trunc(sum(pf_o))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'PLAN ZERO OPERA' AS product, trunc(sum(pz_o))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'PLAN ZERO PER' AS product, trunc(sum(per))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'TDC TITULAR' AS product, trunc(sum(tc_t))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'TDC ADICIONAL' AS product, trunc(sum(tc_a))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'TC DIGITAL' AS product, trunc(sum(tc_d))::BIGINT AS valid_ops FROM once GROUP BY 1
    UNION ALL SELECT strftime(d, '%Y-%m') AS month, 'TC TSYS' AS product, trunc(sum(tsys))::BIGINT AS valid_ops FROM once GROUP BY 1
)
SELECT month, product, ops AS billed_ops, valid_ops, fee AS billed_fee,
       round_even(valid_ops * tariff, 0)::BIGINT AS valid_fee,
       fee - round_even(valid_ops * tariff, 0)::BIGINT AS credit
FROM tariff_lines JOIN months USING (month, product)
