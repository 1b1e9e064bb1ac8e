SELECT sample_id, rep::INT AS rep, label, (1 + i % 5)::INT AS fold5, (1 + i % 10)::INT AS fold10
FROM (
    SELECT *, row_number() OVER (PARTITION BY rep, label ORDER BY md5(rep || ':' || sample_id), sample_id) - 1 AS i
    FROM {{usable_samples}}, range(1, 11) reps(rep)
)
