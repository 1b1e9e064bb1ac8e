SELECT * FROM gene_samples
WHERE label IN ('good', 'poor') AND len(features) = 320
  AND len(list_filter(features, lambda v: isfinite(v))) = 320
