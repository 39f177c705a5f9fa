-- Each request once, with its periods as sorted texts and its asked metrics.
WITH itemised AS (
    SELECT *,
        CASE WHEN contains(time_spec, ':') THEN 'range'
             WHEN contains(time_spec, ',') THEN 'list' ELSE 'single' END AS shape,
        list_transform(
            string_split(time_spec, CASE shape WHEN 'range' THEN ':' ELSE ',' END),
            lambda item: regexp_replace(item, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS items,
        list_transform(
            string_split(coalesce(metrics, ''), ','),
            lambda item: regexp_replace(item, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS names
    FROM (SELECT DISTINCT * FROM lookup_requests)
), spelled AS (
    SELECT *, CASE endpoint
        WHEN 'daily' THEN list_transform(items, lambda item: CASE
            WHEN regexp_full_match(item, '\d{4}-\d\d?-\d\d?') AND item >= '0001'
            THEN try_cast(item AS DATE)::VARCHAR END)
        WHEN 'weekly' THEN list_transform(items, lambda item: CASE
            WHEN regexp_full_match(item, '(19|20)\d\d-\d\d') AND item[6:] BETWEEN '01' AND '53'
                AND NOT regexp_matches(time_spec, '^[[:space:]]|[[:space:]](,|$)') THEN item END)
    END AS texts
    FROM itemised
)
SELECT request_id, requested_at, endpoint, latitude, longitude,
    coalesce(isfinite(latitude::VARCHAR::DOUBLE) AND isfinite(longitude::VARCHAR::DOUBLE), false)
        AS placed,
    CASE WHEN list_count(texts) = len(items) AND (shape != 'range' OR len(items) = 2)
        THEN shape ELSE 'invalid' END AS form,
    CASE form WHEN 'invalid' THEN NULL WHEN 'range' THEN list_sort(texts)
        ELSE list_sort(list_distinct(texts)) END AS periods,
    CASE WHEN metrics = 'all' THEN [<<'@'>>] ELSE list_filter(
        names, lambda name, place: name IN (<<'@'>>) AND list_position(names, name) = place
    ) END AS metric_names
FROM spelled
