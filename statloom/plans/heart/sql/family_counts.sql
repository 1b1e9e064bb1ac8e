WITH arcs AS {{valid_arcs}}, levels AS (FROM {{exam_levels}} WHERE complete), parents AS (
    SELECT net, dst AS node, exam_id, string_agg(src || '=' || level, ',' ORDER BY src) AS parent_levels
    FROM arcs JOIN levels ON levels.node = src GROUP BY net, dst, exam_id
)
SELECT clinic_id, net, node, coalesce(parent_levels, '') AS parent_levels, level, count(*) AS n
FROM levels CROSS JOIN (SELECT DISTINCT net FROM arcs) LEFT JOIN parents USING (net, node, exam_id)
GROUP BY ALL
