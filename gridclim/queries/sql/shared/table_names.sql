SELECT unnest(['daily_history', 'daily_forecast', 'weekly_history', 'weekly_forecast']) AS table_name
