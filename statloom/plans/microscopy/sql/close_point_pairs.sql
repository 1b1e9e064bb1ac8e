SELECT slide_id, point_id AS point_a, other AS point_b, dx, dy, distance
FROM {{point_pairs}}
WHERE mark = 'all' AND point_id < other AND distance <= 2
