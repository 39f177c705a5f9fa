WITH periods AS (
    SELECT table_name, coalesce(date::VARCHAR, printf('%04d-%02d', year, week)) AS period
    FROM ${four_tables}
)
SELECT table_name, min(period) AS span_start, max(period) AS span_end,
    count(DISTINCT period) AS n_periods
FROM ${table_names} LEFT JOIN periods USING (table_name)
GROUP BY table_name
