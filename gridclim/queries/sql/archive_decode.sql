SELECT DISTINCT date, latitude, longitude, <<@>> FROM ${archive_rows}
