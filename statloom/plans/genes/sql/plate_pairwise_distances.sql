WITH panel AS (
    SELECT sample_id, plate_id, [z1, z2, z3, z4, z5] AS z FROM {{gene_panel_export}} JOIN gene_samples USING (sample_id)
)
SELECT a.plate_id, a.sample_id AS sample_a, b.sample_id AS sample_b, list_distance(a.z, b.z) AS distance
FROM panel a JOIN panel b ON a.plate_id = b.plate_id AND a.sample_id < b.sample_id
