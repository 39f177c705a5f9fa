WITH weekly AS (SELECT * FROM ${four_tables} WHERE week IS NOT NULL)
SELECT table_name, year, week, latitude, longitude, count(*) AS n_rows,
    count(DISTINCT [<<@>>]) AS n_versions, bool_or(isoyear(week_start) != year) AS impossible
FROM ${with_monday:weekly}
GROUP BY ALL
HAVING n_rows > 1 OR impossible
