SELECT date, latitude, longitude
FROM ${locations:daily_history},
    (SELECT DATE '2005-01-01' + day_no::INTEGER AS date FROM range(5848) AS days(day_no))
EXCEPT
SELECT date, latitude, longitude FROM daily_history
