SELECT * FROM downloaded_airports
