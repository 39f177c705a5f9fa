SELECT config_id, count(idx) AS n_rows,
    count(DISTINCT (latitude, longitude)) FILTER (idx IS NOT NULL) AS n_locations,
    <<avg(@) FILTER (list_contains(metrics, '@')) AS @>>
FROM (SELECT * FROM ${checked_configs} WHERE failed_check IS NULL)
LEFT JOIN ${clean:daily_history}
    ON date BETWEEN history_start AND history_end
    AND latitude BETWEEN south AND north AND longitude BETWEEN west AND east
GROUP BY config_id
