WITH points AS ${locations:daily_history}
SELECT date, link.latitude, link.longitude, link.tier, <<@>>
FROM ${daily_matches} AS link
JOIN ${daily_tiers} AS stored ON stored.tier = link.tier
    AND stored.latitude = match_latitude AND stored.longitude = match_longitude
