SELECT kind,
       (row_number() OVER (PARTITION BY kind ORDER BY if(kind = 'least', delays, -delays),
                           origin_airport_id, dest_airport_id))::INT AS position,
       * EXCLUDE (kind)
FROM (SELECT unnest(['least', 'most']) AS kind, * FROM route_rates WHERE flights > 500)
QUALIFY position <= 10
