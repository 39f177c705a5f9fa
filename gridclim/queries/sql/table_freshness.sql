WITH dated AS ${four_tables}, ends AS (
    SELECT table_name, max(coalesce(date, week_start + 6)) AS last_day
    FROM ${with_monday:dated}
    GROUP BY table_name, latitude, longitude
), due_days(table_name, due) AS (
    VALUES ('daily_history', DATE '2021-01-04'), ('daily_forecast', DATE '2021-01-21'),
        ('weekly_history', DATE '2021-01-03'), ('weekly_forecast', DATE '2021-01-22')
)
SELECT table_name, due, min(last_day) AS earliest_end, max(last_day) AS latest_end,
    count(last_day) AS n_locations, count(*) FILTER (last_day < due) AS n_behind,
    n_locations > 0 AND n_behind = 0 AS fresh
FROM due_days LEFT JOIN ends USING (table_name)
GROUP BY table_name, due
