SELECT task_id, split_part(learner_id, '.', 1) AS algorithm, learner_id, count(*) AS n, avg(fnr) AS mean_fnr
FROM {{benchmark_files_load}}
WHERE fnr IS NOT NULL
GROUP BY task_id, learner_id
QUALIFY row_number() OVER (PARTITION BY task_id, algorithm ORDER BY round(mean_fnr, 9), learner_id) = 1
