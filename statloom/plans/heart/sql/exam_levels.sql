SELECT exam_id, clinic_id, complete, node, level
FROM (FROM {{exam_discretize}} UNPIVOT INCLUDE NULLS (
    level FOR node IN (age, sex, cp, trestbps, chol, fbs, thalach, exang, oldpeak, slope, target)))
JOIN (SELECT exam_id, clinic_id FROM heart_exams) USING (exam_id)
