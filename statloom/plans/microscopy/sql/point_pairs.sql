SELECT a.*, b.point_id AS other, b.x - a.x AS dx, b.y - a.y AS dy, sqrt(dx * dx + dy * dy) AS distance
FROM {{marked_points}} a JOIN {{marked_points}} b USING (slide_id, mark)
WHERE a.point_id != b.point_id
