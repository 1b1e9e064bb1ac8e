SELECT point_id, slide_id, status, status = 'kept' AND count(*) OVER (PARTITION BY slide_id, x, y) > 1 AS coincident
FROM (
    SELECT *, CASE WHEN xmin IS NULL THEN 'no_slide'
                   WHEN x IS NULL OR y IS NULL OR isnan(x) OR isnan(y) THEN 'no_position'
                   WHEN x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax THEN 'kept'
                   ELSE 'outside' END AS status
    FROM cell_points LEFT JOIN slides USING (slide_id)
)
