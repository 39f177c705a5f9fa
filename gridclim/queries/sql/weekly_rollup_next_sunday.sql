WITH by_sunday AS (
    SELECT *, date + (7 - isodow(date) % 7)::INTEGER AS label FROM ${whole_weeks:daily_history}
)
SELECT label, latitude, longitude, year(label)::INTEGER AS year, week(label)::INTEGER AS week,
    n_days, <<@>>
FROM ${aggregated:by_sunday}
