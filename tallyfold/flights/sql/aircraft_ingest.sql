SELECT * FROM downloaded_aircraft
