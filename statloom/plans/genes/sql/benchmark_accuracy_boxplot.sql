WITH boxes AS (
    SELECT task_id, learner, list(acc) AS accuracies, quantile_cont(acc, [0.25, 0.5, 0.75]) AS q
    FROM {{benchmark_files_load}} WHERE acc IS NOT NULL GROUP BY ALL
), fenced AS (
    SELECT *, list_filter(accuracies, lambda v: greatest(q[1] - v, v - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9) AS inside
    FROM boxes
)
SELECT task_id, learner, split_part(learner, '.', 1) AS algorithm, len(accuracies) AS n,
       q[1] AS q1, q[2] AS median, q[3] AS q3, list_min(inside) AS whisker_low, list_max(inside) AS whisker_high,
       len(accuracies) - len(inside) AS n_outliers
FROM fenced
