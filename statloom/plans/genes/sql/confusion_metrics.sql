SELECT task_id, learner_id, rep, fold,
       count(*) FILTER (prob > 0.5 AND truth = 'poor') AS tp, count(*) FILTER (prob > 0.5 AND truth = 'good') AS fp,
       count(*) FILTER (prob <= 0.5 AND truth = 'good') AS tn, count(*) FILTER (prob <= 0.5 AND truth = 'poor') AS fn,
       (tp + tn) / count(*) AS acc, (fp + fn) / count(*) AS mmce,
       fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr, tp / nullif(fn + tp, 0) AS tpr
FROM {{logged_predictions}}
GROUP BY task_id, learner_id, rep, fold
