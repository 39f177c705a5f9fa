SELECT * FROM ${first_fetched} ANTI JOIN daily_history USING (date, latitude, longitude)
