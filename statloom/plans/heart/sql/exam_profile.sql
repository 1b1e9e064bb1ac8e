SELECT measure, count(*) AS n_rows, count(*) - count(v) AS n_missing, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM (
    SELECT measure, CASE WHEN NOT isnan(reading) THEN reading END AS v
    FROM heart_exams UNPIVOT INCLUDE NULLS (reading FOR measure IN (
        age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target))
)
GROUP BY measure
