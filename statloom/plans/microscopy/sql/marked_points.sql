SELECT * EXCLUDE (note), xmax - xmin AS w, ymax - ymin AS h
FROM cell_points JOIN slides USING (slide_id), (VALUES ('all', NULL), ('red', 1), ('green', 2)) marks(mark, code)
WHERE x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax AND (mark = 'all' OR strain = code)
