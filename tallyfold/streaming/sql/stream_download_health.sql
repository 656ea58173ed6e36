SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS replies,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 204) AS no_data,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 204)) AS failed
FROM replies GROUP BY 1, 2
