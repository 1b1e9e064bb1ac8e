WITH predictions AS (
    SELECT learner_id, fold, label = 'poor' AS truth, max(prior) + sum(term) > 0 AS said
    FROM {{bayes_terms}} JOIN {{kruskal_ranks}} USING (fold, feature),
         (VALUES ('NAB.OF', 320), ('NAB.Uni', 64)) learners(learner_id, kept)
    WHERE k = 5 AND rank <= kept
    GROUP BY learner_id, fold, sample_id, label
)
SELECT learner_id, fold::INT AS fold,
       count(*) FILTER (said AND truth) AS tp, count(*) FILTER (said AND NOT truth) AS fp,
       count(*) FILTER (NOT said AND NOT truth) AS tn, count(*) FILTER (NOT said AND truth) AS fn,
       (tp + tn) / count(*) AS acc, fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr
FROM predictions
GROUP BY learner_id, fold
