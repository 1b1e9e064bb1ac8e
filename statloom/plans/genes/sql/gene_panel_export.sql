SELECT sample_id, label || '.' || sample_id AS row_name,
       scaled[12] AS z1, scaled[57] AS z2, scaled[140] AS z3, scaled[203] AS z4, scaled[288] AS z5, label
FROM {{gene_task_prepare}}
