-- The rows from the earliest Monday to the latest Sunday.
SELECT * FROM $rows
WHERE date >= (SELECT min(date) FROM $rows WHERE isodow(date) = 1)
  AND date <= (SELECT max(date) FROM $rows WHERE isodow(date) = 7)
