"""Train, forecast and validate per-location vector autoregression models on weekly differences."""
