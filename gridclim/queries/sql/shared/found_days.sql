WITH points AS (SELECT * FROM ${parsed_requests} WHERE endpoint = 'daily'),
    matches AS ${daily_matches},
    stored AS (SELECT date::VARCHAR AS period, * FROM ${daily_tiers})
SELECT * FROM ${found_rows}
