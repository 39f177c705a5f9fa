WITH loaded AS (SELECT * FROM ${accounted_lines} WHERE status = 'loaded')
SELECT * FROM ${first_load:loaded}
