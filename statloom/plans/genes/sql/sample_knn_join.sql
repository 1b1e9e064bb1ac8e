WITH scales AS (
    SELECT list(scale ORDER BY feature) AS scale
    FROM (SELECT feature, if(min(value) < max(value), 1 / stddev(value), 0) AS scale
          FROM {{gene_values}} GROUP BY feature)
), scaled AS (
    SELECT sample_id, label, list_transform(features, lambda v, i: v * scale[i]) AS z
    FROM gene_samples, scales
    WHERE len(features) = 320 AND len(list_filter(features, lambda v: isfinite(v))) = 320
), pairs AS (
    SELECT q.sample_id, r.sample_id AS neighbour_id, r.label AS neighbour_label, list_distance(q.z, r.z) AS distance
    FROM scaled q, scaled r
    WHERE q.label IS NULL AND r.label IN ('good', 'poor')
)
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY round(distance, 9), neighbour_id))::INT AS rank,
       neighbour_id, neighbour_label, distance
FROM pairs
QUALIFY rank <= 7
