-- The rows of "stored" that the requests in "points" ask for at their "matches".
WITH asked AS (
    SELECT request_id, form, metric_names, latitude, longitude, periods[-1] AS final,
        unnest(CASE form WHEN 'range' THEN periods[:1] ELSE periods END) AS low
    FROM points
)
SELECT request_id, form,
    stored.* REPLACE (<<CASE WHEN list_contains(metric_names, '@') THEN @ END AS @>>)
FROM asked
JOIN matches USING (latitude, longitude)
JOIN stored ON stored.tier = matches.tier
    AND stored.latitude = match_latitude AND stored.longitude = match_longitude
    AND period BETWEEN low AND CASE form WHEN 'range' THEN final ELSE low END
