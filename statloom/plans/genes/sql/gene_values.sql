SELECT sample_id, plate_id, label, unnest(range(1, 321))::INT AS feature, unnest(features) AS value
FROM {{usable_samples}}
