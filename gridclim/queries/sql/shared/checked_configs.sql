WITH dated AS (
    SELECT *, unnest(bounding_box), list_transform(
        [history_start_date, history_end_date],
        lambda text: CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text >= '0001'
            THEN try_cast(text AS DATE) END
    ) AS ends
    FROM fetch_configs
)
SELECT *, ends[1] AS history_start,
    CASE history_end_date WHEN 'latest' THEN as_of - 2 ELSE ends[2] END AS history_end,
    CASE
        WHEN (history_start <= history_end) IS NOT TRUE THEN 'dates'
        WHEN (forecast_days BETWEEN 1 AND 16) IS NOT TRUE THEN 'forecast_days'
        WHEN (forecast_past_days BETWEEN 1 AND 5) IS NOT TRUE THEN 'past_days'
        WHEN (south BETWEEN -90 AND north AND north::VARCHAR::DOUBLE <= 90
            AND west BETWEEN -180 AND east AND east::VARCHAR::DOUBLE <= 180) IS NOT TRUE THEN 'box'
        WHEN NOT isfinite(step::VARCHAR::DOUBLE) OR step <= 0 THEN 'step'
        WHEN coalesce(len(metrics), 0) = 0 THEN 'metrics'
    END AS failed_check
FROM dated
