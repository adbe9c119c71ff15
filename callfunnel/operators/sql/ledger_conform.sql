-- Dated ledger rows with measures bound to fixed roles, all history.
SELECT CAST(day AS DATE) AS day,
       strftime(CAST(day AS DATE), '%Y-%m') AS month,
       office_code,
       coalesce(CASE WHEN isnan(avance_externo_nro_op) THEN NULL ELSE avance_externo_nro_op END, 0.0) AS av_o,
       coalesce(CASE WHEN isnan(avance_externo_monto_mm) THEN NULL ELSE avance_externo_monto_mm END, 0.0) AS av_m,
       coalesce(CASE WHEN isnan(seguros_desgravamen_avance_nro_op) THEN NULL ELSE seguros_desgravamen_avance_nro_op END, 0.0) AS seg_o,
       coalesce(CASE WHEN isnan(pago_flexible_nro_op) THEN NULL ELSE pago_flexible_nro_op END, 0.0) AS pf_o,
       coalesce(CASE WHEN isnan(pago_flexible_monto_mm) THEN NULL ELSE pago_flexible_monto_mm END, 0.0) AS pf_m,
       coalesce(CASE WHEN isnan(plan_zero_nro_op) THEN NULL ELSE plan_zero_nro_op END, 0.0) AS pz_o,
       coalesce(CASE WHEN isnan(per_nro_op) THEN NULL ELSE per_nro_op END, 0.0) AS per,
       coalesce(CASE WHEN isnan(tc_titular) THEN NULL ELSE tc_titular END, 0.0) AS tc_t,
       coalesce(CASE WHEN isnan(tc_adicional) THEN NULL ELSE tc_adicional END, 0.0) AS tc_a,
       coalesce(CASE WHEN isnan(tc_digital) THEN NULL ELSE tc_digital END, 0.0) AS tc_d,
       coalesce(CASE WHEN isnan(tc_tsys) THEN NULL ELSE tc_tsys END, 0.0) AS tsys
FROM client_ledger
WHERE day IS NOT NULL
