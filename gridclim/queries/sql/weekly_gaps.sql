SELECT latitude, longitude, week_start + 7 AS first_missing, following - 7 AS last_missing,
    ((following - week_start) // 7 - 1)::INTEGER AS n_weeks
FROM (
    SELECT *,
        lead(week_start) OVER (PARTITION BY latitude, longitude ORDER BY week_start) AS following
    FROM ${with_monday:weekly_history}
)
WHERE following > week_start + 7
