WITH expected AS (
    SELECT 'daily_history' AS table_name, DATE '2005-01-01' + unnest(range(5848))::INTEGER AS date,
        (SELECT count(*) FROM ${locations:daily_history}) AS n_all
    UNION ALL
    SELECT 'daily_forecast', DATE '2021-01-05' + unnest(range(17))::INTEGER,
        (SELECT count(*) FROM ${locations:daily_forecast})
)
SELECT table_name, date, count(idx) AS n_locations, n_all - count(idx) AS n_absent,
    bool_and(count(idx) > 0) OVER (PARTITION BY table_name) AS range_covered
FROM expected LEFT JOIN ${four_tables} USING (table_name, date)
GROUP BY table_name, date, n_all
