SELECT slide_id, mark, count(point_id) AS n, area, n / area AS intensity, sqrt(intensity / area) AS intensity_se
FROM (SELECT slide_id, unnest(['all', 'red', 'green']) AS mark, (xmax - xmin) * (ymax - ymin) AS area FROM slides)
LEFT JOIN {{marked_points}} USING (slide_id, mark)
GROUP BY slide_id, mark, area
