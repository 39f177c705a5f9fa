SELECT * EXCLUDE (label) FROM ${rolled_up:daily_history}
