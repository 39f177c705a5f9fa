WITH cells AS (
    SELECT * REPLACE (value::VARCHAR::DOUBLE AS value)
    FROM ${four_tables} UNPIVOT INCLUDE NULLS (value FOR metric IN (<<@>>))
)
SELECT table_name, metric, metric_no,
    count(idx) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (NOT isnan(value)) AS n_values,
    min(value) FILTER (NOT isnan(value)) AS min_value,
    max(value) FILTER (NOT isnan(value)) AS max_value
FROM (FROM ${table_names}, ${metric_names}) LEFT JOIN cells USING (table_name, metric)
GROUP BY ALL
