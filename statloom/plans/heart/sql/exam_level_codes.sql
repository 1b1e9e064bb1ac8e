SELECT node, level, (row_number() OVER (PARTITION BY node ORDER BY level))::INT AS code,
       (count(*) OVER (PARTITION BY node))::INT AS cardinality, count(*) AS n
FROM {{exam_levels}}
WHERE level IS NOT NULL
GROUP BY node, level
