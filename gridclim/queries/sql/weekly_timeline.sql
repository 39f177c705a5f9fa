SELECT year, week, latitude, longitude, week_start, tier, source, <<@>> FROM ${weekly_tiers}
