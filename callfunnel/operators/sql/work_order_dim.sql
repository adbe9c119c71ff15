SELECT * FROM (VALUES ('PLAN ZERO PER', 1320030::BIGINT), ('TDC ADICIONAL', 1220056::BIGINT),
                      ('TDC TITULAR', 1220055::BIGINT), ('REFINANCIAMIENTO', 1220007::BIGINT),
                      ('AVANCE', 1220005::BIGINT)) t(product, work_order)
