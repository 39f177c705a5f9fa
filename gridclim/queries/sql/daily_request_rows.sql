SELECT request_id, date, tier, latitude, longitude, <<@>> FROM ${found_days} WHERE form != 'single'
