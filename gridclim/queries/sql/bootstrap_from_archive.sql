WITH loaded AS (
    SELECT * FROM ${first_fetched} WHERE date BETWEEN DATE '2005-01-01' AND DATE '2021-01-04'
)
SELECT * FROM ${first_load:loaded}
