SELECT sample_id, fold::INT AS fold, label, if(p < 1e-300, 0, p) AS prob, if(p > 0.5, 'poor', 'good') AS prediction
FROM (
    SELECT sample_id, fold, label, 1 / (1 + exp(least(700, -max(prior) - sum(term)))) AS p
    FROM {{bayes_terms}} WHERE k = 10 GROUP BY ALL
)
