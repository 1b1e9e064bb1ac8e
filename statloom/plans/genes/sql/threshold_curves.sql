SELECT task_id, learner_id, step::INT AS step, step / 99 AS threshold,
       avg(fpr) AS fpr, avg(tpr) AS tpr, avg(mmce) AS mmce
FROM (
    SELECT task_id, learner_id, step,
           avg((prob > step / 99)::INT) FILTER (truth = 'good') AS fpr,
           avg((prob > step / 99)::INT) FILTER (truth = 'poor') AS tpr,
           avg(((prob > step / 99) != (truth = 'poor'))::INT) AS mmce
    FROM {{logged_predictions}}, range(100) steps(step)
    GROUP BY task_id, learner_id, rep, fold, step
)
GROUP BY task_id, learner_id, step
