-- Each gene's share of each held-out sample's log-odds of a poor outcome, under 5-fold and 10-fold cross-validation.
WITH dealt AS (
    SELECT sample_id, label, feature, value, k, if(k = 5, fold5, fold10) AS fold
    FROM {{gene_values}} JOIN {{stratified_folds}} USING (sample_id, label), (VALUES (5), (10)) counts(k)
    WHERE rep = 1
), classes AS (
    SELECT k, held_out AS fold, feature, label, count(*) AS n, avg(value) AS mean,
           CASE WHEN min(value) < max(value) THEN stddev(value) END AS sd
    FROM dealt, range(1, 11) folds(held_out)
    WHERE dealt.fold != held_out
    GROUP BY k, held_out, feature, label
)
SELECT k, fold, sample_id, dealt.label, feature, ln(poor.n / good.n) AS prior,
       coalesce(ln(good.sd / poor.sd)
                + (((value - good.mean) / good.sd) ^ 2 - ((value - poor.mean) / poor.sd) ^ 2) / 2, 0) AS term
FROM dealt
JOIN (FROM classes WHERE label = 'poor') poor USING (k, fold, feature)
JOIN (FROM classes WHERE label = 'good') good USING (k, fold, feature)
