-- The ranking on the samples outside each of five folds. Fold 0 holds out nothing.
WITH ranked AS (
    SELECT fold, feature, label, count(*) OVER (PARTITION BY fold, feature, value) AS ties,
           rank() OVER (PARTITION BY fold, feature ORDER BY value) + (ties - 1) / 2 AS mid_rank
    FROM {{gene_values}} JOIN {{stratified_folds}} USING (sample_id, label), range(6) folds(fold)
    WHERE rep = 1 AND fold5 != fold
), classes AS (
    SELECT fold, feature, count(*) AS size, sum(mid_rank) AS rank_sum, sum(ties * ties - 1) AS tied
    FROM ranked GROUP BY fold, feature, label
), statistics AS (
    SELECT fold, feature, sum(size)::DOUBLE AS n,
           CASE WHEN count(*) = 2 AND sum(tied) < n * n * n - n THEN
               (12 / (n * (n + 1)) * sum(rank_sum * rank_sum / size) - 3 * (n + 1)) / (1 - sum(tied) / (n * n * n - n))
           END AS h
    FROM classes GROUP BY fold, feature
)
SELECT fold, feature, if(h < 1e-9, 0, h) AS score,
       (row_number() OVER (PARTITION BY fold ORDER BY round(score, 9) DESC NULLS LAST, feature))::INT AS rank
FROM statistics
