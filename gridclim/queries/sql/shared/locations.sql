SELECT DISTINCT latitude, longitude FROM $rows
