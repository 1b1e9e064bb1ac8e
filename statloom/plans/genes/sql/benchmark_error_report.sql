SELECT task_id, learner, metric, count(if(metric = 'fpr', fpr, fnr)) AS n, avg(if(metric = 'fpr', fpr, fnr)) AS mean
FROM {{benchmark_files_load}}, (VALUES ('fpr'), ('fnr')) metrics(metric)
GROUP BY task_id, learner, metric
