WITH daily AS (SELECT * FROM ${four_tables} WHERE date IS NOT NULL)
SELECT table_name, date, latitude, longitude,
    CASE
        WHEN date < coalesce(min(date) FILTER (isodow(date) = 1) OVER whole, 'infinity') THEN 'head'
        WHEN date > coalesce(max(date) FILTER (isodow(date) = 7) OVER whole, '-infinity') THEN 'tail'
    END AS piece,
    <<@>>
FROM ${clean:daily}
WINDOW whole AS (PARTITION BY table_name)
QUALIFY piece IS NOT NULL
