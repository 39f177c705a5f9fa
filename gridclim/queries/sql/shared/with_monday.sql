-- Weekly rows with the Monday of their label.
SELECT *, date_trunc('week', make_date(year, 1, 4))::DATE + 7 * (week - 1) AS week_start
FROM ${clean:$rows}
