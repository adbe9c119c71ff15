-- Typed activity of campaign products in the trailing thirteen months, before any join (reporting date 2026-03-18).
WITH raw AS (
    SELECT a.*,
           regexp_replace(a.agent_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS agent_t,
           regexp_replace(a.attempts, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS attempts_t,
           regexp_replace(a.contacts, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS contacts_t,
           regexp_replace(a.commitments, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS commitments_t,
           regexp_replace(a.amount, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS amount_t
    FROM agent_activity a
    WHERE a.period >= 202503
      AND a.product_id NOT IN (763, 879, 872, 685, 321, 288, 257)
      AND a.product_id IN (785, 784, 740, 499, 444, 569, 761, 762, 589, 760, 588, 585, 325, 333)
)
SELECT period::INTEGER AS period, CAST(loaded_at AS DATE) AS known_on,
       CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?')
            THEN TRY_CAST(substr(day, 1, 10) AS DATE) END AS day,
       coalesce(upper(agent_t), 'NAN') AS agent,
       product_id::INTEGER AS product_id,
       CASE WHEN product_id IN (785, 784, 740, 499) THEN 'TDC TITULAR'
            WHEN product_id IN (444) THEN 'TDC ADICIONAL'
            WHEN product_id IN (569, 761, 762, 589, 760, 588) THEN 'REFINANCIAMIENTO'
            WHEN product_id IN (585, 325, 333) THEN 'AVANCE' END AS campaign,
       CASE WHEN regexp_full_match(attempts_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(CAST(attempts_t AS DOUBLE))::BIGINT ELSE 0 END AS attempts,
       CASE WHEN regexp_full_match(contacts_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(CAST(contacts_t AS DOUBLE))::BIGINT ELSE 0 END AS contacts,
       CASE WHEN regexp_full_match(commitments_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(CAST(commitments_t AS DOUBLE))::BIGINT ELSE 0 END AS commitments,
       CASE WHEN regexp_full_match(amount_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(CAST(amount_t AS DOUBLE))::BIGINT ELSE 0 END AS amount,
       coalesce(shift, 0.0) AS shift,
       coalesce(talk, 0.0) AS talk,
       coalesce(available, 0.0) AS available,
       coalesce(aht, 0.0) AS aht
FROM raw
