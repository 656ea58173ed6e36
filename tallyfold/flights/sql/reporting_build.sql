SELECT * EXCLUDE (date), if(dep_delay_new > 0, 1, 0) AS is_delayed FROM flown
