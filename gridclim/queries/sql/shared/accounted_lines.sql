WITH split AS (
    SELECT line_id, line_text, list_transform(
        string_split(line_text, ','), lambda field: regexp_replace(field, '^"(.*)"$', '\1')
    ) AS fields
    FROM history_csv
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d?-\d\d?') AND fields[1] >= '0001'
            THEN try_cast(fields[1] AS DATE) END AS date,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END) AS numbers
    FROM split
), checked AS (
    SELECT *, CASE
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN fields = ['date', 'latitude', 'longitude', <<'@'>>] THEN 'header'
        WHEN len(fields) != 15 THEN 'bad_shape'
        WHEN date IS NULL OR numbers[2] IS NULL OR numbers[3] IS NULL THEN 'bad_key'
        WHEN len(list_filter(
            range(4, 16), lambda i: numbers[i] IS NULL AND fields[i] NOT IN ('', 'NaN')
        )) > 0 THEN 'bad_value'
    END AS fault
    FROM parsed
)
SELECT line_id,
    CASE row_number() OVER (PARTITION BY date, numbers[2], numbers[3] ORDER BY line_id)
        WHEN 1 THEN 'loaded' ELSE 'repeat' END AS status,
    date, numbers[2] AS latitude, numbers[3] AS longitude,
    <<numbers[3 + list_position(names, '@')] AS @>>
FROM (SELECT *, [<<'@'>>] AS names FROM checked WHERE fault IS NULL)
UNION ALL BY NAME
SELECT line_id, fault AS status FROM checked WHERE fault IS NOT NULL
