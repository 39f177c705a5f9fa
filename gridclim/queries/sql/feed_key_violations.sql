WITH readings AS (
    SELECT *, [<<@>>] AS sent, row_number() OVER cell AS turn,
        first_value([<<@>>]) OVER cell AS sent_first
    FROM ${keyed_feed}
    WINDOW cell AS (PARTITION BY date, latitude, longitude ORDER BY arrived_at, reading_id)
)
SELECT reading_id, batch_id, if(idx IS NULL, 'repeat', 'stored') AS problem,
    sent IS DISTINCT FROM if(idx IS NULL, sent_first, [<<stored.@>>]) AS differs
FROM readings LEFT JOIN ${clean:daily_history} AS stored USING (date, latitude, longitude)
WHERE idx IS NOT NULL OR turn > 1
UNION
SELECT reading_id, batch_id, 'no_key', NULL FROM daily_feed ANTI JOIN readings USING (reading_id)
