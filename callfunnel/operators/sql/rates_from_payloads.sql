WITH j AS (
    SELECT *,
           regexp_replace(CASE WHEN feed = 'primary' THEN json_extract_string(payload, '$.Series.Obs[0].value')
                               ELSE replace(json_extract_string(payload, '$.serie[0].valor'), ',', '.') END,
                          '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS txt
    FROM rate_responses
)
SELECT response_id, feed, requested_day,
       CASE WHEN feed = 'primary' THEN requested_day
            ELSE TRY_CAST(substr(json_extract_string(payload, '$.serie[0].fecha'), 1, 10) AS DATE) END AS rate_day,
       CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(txt AS DOUBLE)
            WHEN feed = 'primary' AND regexp_full_match(replace(replace(txt, '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(replace(replace(txt, '.', ''), ',', '.') AS DOUBLE) END AS rate,
       received_at
FROM j
