WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS answer FROM forecast_payloads
), dated AS (
    SELECT *, ['DOUBLE', 'BIGINT', 'UBIGINT'] AS numbers, list_transform(
        json_extract_string(answer, '$.daily.time[*]'),
        lambda text: CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text >= '0001'
            THEN try_cast(text AS DATE) END
    ) AS dates
    FROM parsed
)
SELECT *,
    CASE
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'json'
        WHEN json_type(answer, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'data'
        WHEN (list_contains(numbers, json_type(answer, '$.latitude'))
            AND list_contains(numbers, json_type(answer, '$.longitude'))) IS NOT TRUE THEN 'location'
        WHEN len(dates) = 0 OR len(list_distinct(dates)) != len(dates) THEN 'axis'
        WHEN NOT list_bool_and([<<
            coalesce(json_type(answer, '$.daily.@'), 'NULL') = 'NULL'
            OR (json_array_length(answer, '$.daily.@') = len(dates)
                AND list_has_all(numbers || ['NULL'], json_type(answer, '$.daily.@[*]')))
        >>]) THEN 'values'
    END AS failed_check
FROM dated
