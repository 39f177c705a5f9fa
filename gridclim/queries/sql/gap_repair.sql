SELECT * FROM ${first_fetched} SEMI JOIN ${missing_cells} USING (date, latitude, longitude)
