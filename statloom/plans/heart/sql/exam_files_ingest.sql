WITH files AS (
    SELECT DISTINCT file_id, clinic_id,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM exam_files
), cells AS (
    SELECT file_id, clinic_id, line_no, list_transform(
        regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
        lambda c: trim(regexp_replace(trim(c), '^"(.*)"$', '\1'))) AS cell
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), typed AS (
    SELECT *, list_transform(cell, lambda c, i: if(i = 10,
        try_cast(regexp_extract(c, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE),
        try_cast(regexp_extract(c, '^[+-]?\d+$') AS INT))) AS v
    FROM cells
)
SELECT file_id, line_no::INT AS line_no, clinic_id,
       v[1]::INT AS age, v[2]::INT AS sex, v[3]::INT AS cp, v[4]::INT AS trestbps, v[5]::INT AS chol, v[6]::INT AS fbs,
       v[7]::INT AS restecg, v[8]::INT AS thalach, v[9]::INT AS exang, v[10] AS oldpeak, v[11]::INT AS slope,
       v[12]::INT AS ca, v[13]::INT AS thal, v[14]::INT AS target
FROM typed
WHERE line_no > 1 AND len(cell) = 14 AND list_count(v) = len(list_filter(cell, lambda c: c NOT IN ('', 'NA')))
  AND file_id IN (
    SELECT file_id FROM cells
    WHERE line_no = 1
      AND cell = string_split('age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak,slope,ca,thal,target', ','))
