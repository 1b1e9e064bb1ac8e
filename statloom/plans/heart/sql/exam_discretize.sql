SELECT *, list_count([age, sex, cp, trestbps, chol, fbs, thalach, exang, oldpeak, slope, target]) = 11 AS complete
FROM (
    SELECT exam_id,
        CASE WHEN age < 60 THEN 'young' WHEN age >= 60 THEN 'old' END AS age,
        CASE sex WHEN 0 THEN 'female' WHEN 1 THEN 'male' END AS sex,
        CASE WHEN cp IN (0, 3) THEN 'no.chest.pain' WHEN cp IN (1, 2) THEN 'chest.pain' END AS cp,
        CASE WHEN trestbps <= 130 THEN 'less.than.130' WHEN trestbps > 130 THEN 'more.than.130' END AS trestbps,
        CASE WHEN chol <= 220 THEN 'normal' WHEN chol <= 300 THEN 'high' WHEN chol > 300 THEN 'very.high' END AS chol,
        CASE fbs WHEN 0 THEN 'normal' WHEN 1 THEN 'high' END AS fbs,
        CASE WHEN thalach <= 120 THEN 'less.than.120.bpm' WHEN thalach > 120 THEN 'more.than.120.bpm' END AS thalach,
        CASE exang WHEN 0 THEN 'no.angina' WHEN 1 THEN 'angina' END AS exang,
        CASE WHEN isnan(oldpeak) THEN NULL WHEN oldpeak <= 0.1 THEN 'less.than.0.1.mV'
             WHEN oldpeak <= 0.75 THEN '0.1..0.75.mV' WHEN oldpeak > 0.75 THEN 'more.than.0.75.mV' END AS oldpeak,
        CASE slope WHEN 0 THEN 'upsloping' WHEN 1 THEN 'flat' WHEN 2 THEN 'downsloping' END AS slope,
        CASE target WHEN 0 THEN 'disease' WHEN 1 THEN 'not.disease' END AS target
    FROM heart_exams
)
