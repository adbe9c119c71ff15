-- uses: ledger_conform
WITH l AS (
    SELECT 'AVANCE' AS product, month, av_o AS v FROM ledger_conform
    UNION ALL SELECT 'REFINANCIAMIENTO', month, pf_o FROM ledger_conform
    UNION ALL SELECT 'TDC TITULAR', month, tc_t FROM ledger_conform
    UNION ALL SELECT 'TDC ADICIONAL', month, tc_a FROM ledger_conform
    UNION ALL SELECT 'PLAN ZERO PER', month, pz_o FROM ledger_conform
), monthly AS (SELECT product, month, sum(v) AS y FROM l GROUP BY product, month),
closed AS (
    SELECT product, month, y, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS k
    FROM monthly WHERE month < (SELECT max(month) FROM monthly)
), fit AS (
    SELECT product, count(*) AS nm, regr_slope(y, k) AS slope, regr_intercept(y, k) AS icpt, max(k) AS last_k
    FROM closed GROUP BY product
), res AS (
    SELECT c.product, c.k, c.y - (f.icpt + f.slope * c.k) AS res, CASE WHEN f.icpt + f.slope * c.k <> 0 THEN c.y / (f.icpt + f.slope * c.k) END AS ratio
    FROM closed c JOIN fit f USING (product)
), sd AS (SELECT product, stddev_pop(res) AS sd FROM res GROUP BY product),
fac AS (SELECT product, k % 12 AS moy, avg(ratio) AS factor FROM res GROUP BY product, k % 12),
h AS (SELECT f.*, sd.sd, hz.h, f.last_k + hz.h AS tk FROM fit f JOIN sd USING (product)
      CROSS JOIN (SELECT range AS h FROM range(1, 7)) hz WHERE f.nm >= 2)
SELECT h.product, h.h::INTEGER AS horizon,
       printf('%04d-%02d', (h.tk // 12)::INTEGER, (h.tk % 12 + 1)::INTEGER) AS month,
       (h.icpt + h.slope * h.tk) * CASE WHEN h.nm >= 24 THEN coalesce(fac.factor, 1.0) ELSE 1.0 END AS point,
       (h.icpt + h.slope * h.tk) * CASE WHEN h.nm >= 24 THEN coalesce(fac.factor, 1.0) ELSE 1.0 END - 1.645 * h.sd AS low,
       (h.icpt + h.slope * h.tk) * CASE WHEN h.nm >= 24 THEN coalesce(fac.factor, 1.0) ELSE 1.0 END + 1.645 * h.sd AS high
FROM h LEFT JOIN fac ON fac.product = h.product AND fac.moy = h.tk % 12
