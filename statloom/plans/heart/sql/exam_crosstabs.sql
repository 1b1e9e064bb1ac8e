SELECT clinic_id, node, level, count(*) FILTER (target = 0) AS n_disease, count(*) FILTER (target = 1) AS n_not_disease
FROM (SELECT DISTINCT clinic_id FROM heart_exams) CROSS JOIN {{declared_levels}}
LEFT JOIN {{exam_levels}} USING (clinic_id, node, level)
LEFT JOIN (SELECT exam_id, target FROM heart_exams) USING (exam_id)
WHERE node != 'target'
GROUP BY clinic_id, node, level
