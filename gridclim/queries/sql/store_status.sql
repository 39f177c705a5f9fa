WITH counted AS (
    SELECT 'new' AS stage, table_name, NULL::BIGINT AS n_rows FROM ${table_names}
    UNION ALL
    SELECT 'created', table_name, 0 FROM ${table_names}
    UNION ALL
    SELECT 'loaded', table_name, count(idx)
    FROM ${table_names} LEFT JOIN ${four_tables} USING (table_name) GROUP BY table_name
)
SELECT stage, table_name,
    CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'filled' END AS state,
    n_rows, bool_or(coalesce(n_rows, 0) = 0) OVER (PARTITION BY stage) AS bootstrap_needed
FROM counted
