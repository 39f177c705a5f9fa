SELECT date, latitude, longitude, <<@>> FROM ${clean:daily_history}
