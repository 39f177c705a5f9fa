WITH on_time AS (
    SELECT * FROM ${keyed_feed}
    WHERE make_timestamp(epoch_us(arrived_at)) < date_trunc('week', date) + INTERVAL 9 DAY
    QUALIFY row_number() OVER (
        PARTITION BY date, latitude, longitude ORDER BY arrived_at, reading_id) = 1
)
SELECT * EXCLUDE (label) FROM ${iso_weeks:on_time}
