SELECT latitude, longitude, obs_no, week_start, weeks_apart, <<@>> FROM ${differences}
