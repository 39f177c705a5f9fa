WITH steps AS (
    SELECT latitude, longitude, week_start, idx,
        ((week_start - lag(week_start) OVER series) // 7)::INTEGER AS weeks_apart,
        <<@ - lag(@) OVER series AS @>>
    FROM ${with_monday:weekly_history}
    WINDOW series AS (PARTITION BY latitude, longitude ORDER BY week_start, idx)
)
SELECT *,
    row_number() OVER (PARTITION BY latitude, longitude ORDER BY week_start, idx)::INTEGER AS obs_no,
    count(*) OVER (PARTITION BY latitude, longitude) AS n_obs
FROM ${clean:steps}
WHERE list_count([<<@>>]) = 12
