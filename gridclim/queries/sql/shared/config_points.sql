WITH usable AS MATERIALIZED (
    SELECT * REPLACE (coalesce(step, 2) AS step) FROM ${checked_configs} WHERE failed_check IS NULL
)
SELECT usable.*, south + i * step AS latitude, west + j * step AS longitude
FROM usable,
    range(((north - south) / step)::BIGINT + 2) AS northward(i),
    range(((east - west) / step)::BIGINT + 2) AS eastward(j)
WHERE (i = 0 OR south + i * step < north) AND (j = 0 OR west + j * step < east)
