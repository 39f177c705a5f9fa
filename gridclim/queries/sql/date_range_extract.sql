SELECT date, latitude, longitude, precipitation_sum, temperature_2m_min
FROM ${clean:daily_history}
WHERE date BETWEEN DATE '2019-12-01' AND DATE '2020-02-29'
