WITH cells AS (
    SELECT *, n * ln(n / sum(n) OVER (PARTITION BY clinic_id, net, node, parent_levels)) AS loglik
    FROM {{family_counts}}
), scores AS (
    SELECT clinic_id, net, (sum(n) / 11)::BIGINT AS exams, sum(loglik) - params * ln(exams) / 2 AS bic
    FROM cells JOIN (SELECT net, round(sum((r - 1) / r)) AS params FROM {{table_cells}} GROUP BY net) USING (net)
    GROUP BY clinic_id, net, params
)
SELECT clinic_id, net, exams AS n, bic, (
    SELECT 1 + count(*) FROM scores rival
    WHERE rival.clinic_id = own.clinic_id AND rival.bic > own.bic + 1e-11 * abs(own.bic))::INT AS rank
FROM scores own
