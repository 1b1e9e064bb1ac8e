WITH files AS (
    SELECT DISTINCT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM result_files
), cells AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c)) AS cell
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), typed AS (
    SELECT *, split_part(cell[3], '.', 1) || '.' || CASE split_part(cell[3], '.', 2)
               WHEN 'Original' THEN 'OF' WHEN 'Univariate' THEN 'Uni'
               WHEN 'Multivariate' THEN 'Mul' WHEN 'Wrapper' THEN 'Wrap' END AS short,
           list_transform(cell, lambda c:
               CASE WHEN try_cast(c AS DOUBLE) BETWEEN 0 AND 1 THEN try_cast(c AS DOUBLE) END) AS rate
    FROM cells
)
SELECT file_id, line_no::INT AS line_no, cell[2] AS task_id, cell[3] AS learner_id, coalesce(short, cell[3]) AS learner,
       try_cast(regexp_extract(cell[4], '^ *[+-]?\d+ *$') AS INT) AS iter,
       rate[5] AS acc, rate[6] AS fpr, rate[7] AS fnr
FROM typed
WHERE line_no > 1 AND len(cell) = 7 AND file_id IN (
    SELECT file_id FROM cells WHERE line_no = 1 AND cell = ['', 'task.id', 'learner.id', 'iter', 'acc', 'fpr', 'fnr'])
