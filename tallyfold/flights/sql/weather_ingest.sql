SELECT * EXCLUDE (fetched_at) FROM downloaded_weather
