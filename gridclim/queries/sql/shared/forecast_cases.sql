-- Each forecast value beside the one observed at the nearest history location.
WITH points AS ${forecast_rows}
SELECT predicted.latitude, predicted.longitude, lead_days, predicted.metric,
    predicted.value AS forecast, seen.value AS observed, forecast - observed AS error
FROM ${values:points} AS predicted
JOIN ${nearest:daily_history} USING (latitude, longitude)
JOIN ${values:daily_history} AS seen
    ON seen.latitude = match_latitude AND seen.longitude = match_longitude
    AND seen.date = predicted.date AND seen.metric = predicted.metric
