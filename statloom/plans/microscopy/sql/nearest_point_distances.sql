SELECT point_id, slide_id, nearest.id AS neighbour_id, nearest.distance,
       least(x - xmin, xmax - x, y - ymin, ymax - y) AS edge_distance
FROM {{marked_points}}
LEFT JOIN (
    SELECT point_id, min({'distance': distance, 'id': other}) AS nearest
    FROM {{point_pairs}} WHERE mark = 'all' GROUP BY point_id
) USING (point_id)
WHERE mark = 'all'
