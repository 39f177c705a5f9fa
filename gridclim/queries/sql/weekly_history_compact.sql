WITH mended AS (
    SELECT * REPLACE (
        if(isoyear(week_start) != year AND week(make_date(year - 1, 12, 31)) = 53, year - 1, year)
        AS year)
    FROM ${with_monday:weekly_history}
)
SELECT year, week, latitude, longitude, count(*) OVER same_key - 1 AS n_dropped, <<@>>
FROM mended
WINDOW same_key AS (PARTITION BY year, week, latitude, longitude)
QUALIFY idx = max(idx) OVER same_key
