WITH landed AS (
    SELECT DISTINCT 'archive' AS kind, payload_id, fetched_at FROM archive_payloads
    UNION ALL
    SELECT DISTINCT 'forecast', payload_id, fetched_at FROM forecast_payloads
), counted AS (
    SELECT period, allowed, date_trunc(period, make_timestamp(epoch_us(fetched_at))) AS period_start,
        count(*) FILTER (kind = 'archive') AS n_archive,
        count(*) FILTER (kind = 'forecast') AS n_forecast,
        31.3 * n_archive + 1.2 * n_forecast AS spent
    FROM landed, (VALUES ('minute', 600), ('hour', 5000), ('day', 10000)) AS quotas(period, allowed)
    GROUP BY period, allowed, period_start
)
SELECT period, period_start, n_archive, n_forecast, spent::DOUBLE AS units_spent,
    greatest(allowed - spent, 0)::DOUBLE AS units_left, spent > allowed AS exceeded
FROM counted
