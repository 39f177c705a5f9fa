-- The metrics with their place in the stored order, from 1.
SELECT metric, metric_no::INTEGER AS metric_no
FROM unnest([<<'@'>>]) WITH ORDINALITY AS listed(metric, metric_no)
