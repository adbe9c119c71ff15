-- uses: funnel_conversion
WITH c AS (
    SELECT period, campaign, CAST(attempts AS DOUBLE) AS a, contact_rate AS c, commitment_rate AS k, realisation AS r,
           (period // 100) * 12 + period % 100 - 1 AS idx
    FROM funnel_conversion
    WHERE contact_rate IS NOT NULL AND commitment_rate IS NOT NULL AND realisation IS NOT NULL
)
SELECT m1.period, m1.campaign,
       m0.a * m0.c * m0.k * m0.r AS previous_operations,
       m1.a * m1.c * m1.k * m1.r AS operations,
       (m1.a - m0.a) * m0.c * m0.k * m0.r AS attempts_effect,
       m1.a * (m1.c - m0.c) * m0.k * m0.r AS contact_effect,
       m1.a * m1.c * (m1.k - m0.k) * m0.r AS commitment_effect,
       m1.a * m1.c * m1.k * (m1.r - m0.r) AS realisation_effect
FROM c m1 JOIN c m0 ON m0.campaign = m1.campaign AND m0.idx = m1.idx - 1
