SELECT DISTINCT * FROM fold_predictions WHERE truth IN ('good', 'poor') AND prob BETWEEN 0 AND 1 AND isfinite(prob)
