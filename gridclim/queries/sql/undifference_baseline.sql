SELECT latitude, longitude, (obs_no - n_obs + 52)::INTEGER AS weeks_ahead,
    isoyear(base.week_start + 7 * weeks_ahead)::INTEGER AS year,
    week(base.week_start + 7 * weeks_ahead)::INTEGER AS week,
    <<base.@ + sum(step.@) OVER so_far AS @>>
FROM ${differences} AS step JOIN ${bases} AS base USING (latitude, longitude)
WHERE n_obs >= 52 AND obs_no > n_obs - 52
WINDOW so_far AS (PARTITION BY latitude, longitude ORDER BY obs_no)
