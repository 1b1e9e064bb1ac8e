SELECT sample_id, label, label = 'poor' AS positive, list(z ORDER BY feature) AS scaled
FROM {{standardised_values}}
GROUP BY sample_id, label
