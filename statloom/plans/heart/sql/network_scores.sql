WITH configurations AS (
    SELECT net, count(*) - 1 AS params, sum(n * ln(greatest(n, 1))) - sum(n) * ln(greatest(sum(n), 1)) AS loglik,
           lgamma(count(*)) - lgamma(sum(n) + count(*)) + sum(lgamma(n + 1)) AS k2
    FROM {{fit_probability_tables}} GROUP BY net, node, parent_levels
), scores AS (
    SELECT net, sum(params)::BIGINT AS params, sum(loglik) AS loglik, sum(k2) AS k2 FROM configurations GROUP BY net
)
SELECT net, params IS NOT NULL AS valid, n, n_arcs, params, loglik, loglik - params AS aic,
       loglik - params * ln(n) / 2 AS bic, k2
FROM (SELECT net, count(DISTINCT (src, dst))::INT AS n_arcs FROM net_arcs GROUP BY net) LEFT JOIN scores USING (net),
     (SELECT count(*) AS n FROM {{exam_discretize}} WHERE complete)
