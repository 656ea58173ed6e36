-- All flights, with NaN as null and their date where it exists.
all_flights AS (
    SELECT id, month, day_of_month, day_of_week, op_unique_carrier, tail_num, op_carrier_fl_num,
           origin_airport_id, dest_airport_id, crs_dep_time, dep_time_blk, crs_arr_time,
           arr_time_blk, distance_group, year,
           [x FOR x IN [COLUMNS('^(dep_time|arr_time|.*delay.*|cancelled|.*elapsed.*|distance)$')]
              IF NOT isnan(x)][1] AS "\0",
           CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day_of_month))
           END AS date
    FROM flight
),
flown AS (SELECT * FROM all_flights WHERE cancelled = 0),
studied AS (
    SELECT *, coalesce(dep_delay_new > 15, false) AS late
    FROM flown WHERE year IS DISTINCT FROM 2020
),
trimmed AS (SELECT * FROM studied WHERE distance <= 2475),
airports AS (
    SELECT * FROM airport_list WHERE origin_airport_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY origin_airport_id)
),
readings AS (
    SELECT id, station, name,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(date AS DATE)
           END AS date,
           [x FOR x IN [COLUMNS('^(prcp|snow|snwd|tmax|awnd)$')] IF NOT isnan(x)][1] AS "\0"
    FROM airport_weather
),
airport_days AS (
    SELECT a.origin_airport_id, r.date, r.station, r.prcp, r.snow, r.snwd, r.tmax, r.awnd
    FROM airports a JOIN readings r USING (name)
    QUALIFY r.id = max(r.id) OVER (PARTITION BY r.name, r.date)
),
trimmed_with_weather AS (
    SELECT * FROM trimmed LEFT JOIN airport_days USING (origin_airport_id, date)
),
trimmed_with_aircraft AS (
    SELECT *, (SELECT max(a.manufacture_year) FROM aircraft a WHERE a.tail_num = f.tail_num)
              AS manufacture_year
    FROM trimmed f
),
route_rates AS (
    SELECT f.origin_airport_id, f.dest_airport_id, o.origin_city_name,
           d.origin_city_name AS destination_city_name,
           count(*) AS flights, count(*) FILTER (late) AS delayed,
           round_even(delayed / flights * 100, 0) / 100 AS delays
    FROM trimmed f
    LEFT JOIN airports o ON o.origin_airport_id = f.origin_airport_id
    LEFT JOIN airports d ON d.origin_airport_id = f.dest_airport_id
    WHERE f.origin_airport_id IS NOT NULL AND f.dest_airport_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
-- Every reply once, and whether its body is one array of objects.
replies AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(body)
                THEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                ELSE false END AS readable
    FROM api_replies
),
reply_records AS (
    SELECT endpoint, reply_id, fetched_at, generate_subscripts(records, 1)::INT AS position,
           unnest(records) AS record
    FROM (SELECT *, CASE WHEN readable THEN json_extract(body, '$[*]') END AS records FROM replies)
    WHERE status = 200
),
-- A record's values by key, as text, as numbers and as whole numbers.
reply_values AS (
    SELECT *, map(keys, [if(n = floor(n), try_cast(n AS BIGINT), NULL) FOR n IN map_values(number)])
              AS whole
    FROM (
        SELECT *, map(keys, json_extract_string(record, '$.*')) AS text,
               map(keys, [try_cast(v::VARCHAR AS DOUBLE) FOR v IN json_extract(record, '$.*')])
               AS number
        FROM (SELECT *, json_keys(record) AS keys FROM reply_records)
    )
),
downloaded_flights AS (
    SELECT fetched_at, reply_id, position,
           whole['MONTH'] AS month, whole['DAY_OF_MONTH'] AS day_of_month,
           whole['DAY_OF_WEEK'] AS day_of_week, text['OP_UNIQUE_CARRIER'] AS op_unique_carrier,
           text['TAIL_NUM'] AS tail_num, whole['OP_CARRIER_FL_NUM'] AS op_carrier_fl_num,
           whole['ORIGIN_AIRPORT_ID'] AS origin_airport_id,
           whole['DEST_AIRPORT_ID'] AS dest_airport_id, whole['CRS_DEP_TIME'] AS crs_dep_time,
           number['DEP_TIME'] AS dep_time, number['DEP_DELAY_NEW'] AS dep_delay_new,
           text['DEP_TIME_BLK'] AS dep_time_blk, whole['CRS_ARR_TIME'] AS crs_arr_time,
           number['ARR_TIME'] AS arr_time, number['ARR_DELAY_NEW'] AS arr_delay_new,
           text['ARR_TIME_BLK'] AS arr_time_blk, number['CANCELLED'] AS cancelled,
           number['CRS_ELAPSED_TIME'] AS crs_elapsed_time,
           number['ACTUAL_ELAPSED_TIME'] AS actual_elapsed_time, number['DISTANCE'] AS distance,
           whole['DISTANCE_GROUP'] AS distance_group, number['CARRIER_DELAY'] AS carrier_delay,
           number['WEATHER_DELAY'] AS weather_delay, number['NAS_DELAY'] AS nas_delay,
           number['SECURITY_DELAY'] AS security_delay,
           number['LATE_AIRCRAFT_DELAY'] AS late_aircraft_delay, whole['YEAR'] AS year
    FROM reply_values WHERE endpoint = 'flight'
),
downloaded_weather AS (
    SELECT fetched_at, reply_id, position,
           text['STATION'] AS station, text['NAME'] AS name, text['DATE'] AS date,
           number['AWND'] AS awnd, number['PGTM'] AS pgtm, number['PRCP'] AS prcp,
           number['SNOW'] AS snow, number['SNWD'] AS snwd, number['TAVG'] AS tavg,
           number['TMAX'] AS tmax, number['TMIN'] AS tmin, number['WDF2'] AS wdf2,
           number['WDF5'] AS wdf5, number['WSF2'] AS wsf2, number['WSF5'] AS wsf5,
           number['WT01'] AS wt01, number['WT02'] AS wt02, number['WT03'] AS wt03,
           number['WT04'] AS wt04, number['WT05'] AS wt05, number['WT06'] AS wt06,
           number['WT07'] AS wt07, number['WT08'] AS wt08, number['WT09'] AS wt09,
           number['WESD'] AS wesd, number['WT10'] AS wt10, number['PSUN'] AS psun,
           number['TSUN'] AS tsun, number['SN32'] AS sn32, number['SX32'] AS sx32,
           number['TOBS'] AS tobs, number['WT11'] AS wt11, number['WT18'] AS wt18
    FROM reply_values WHERE endpoint = 'weather'
),
downloaded_aircraft AS (
    SELECT reply_id, position,
           whole['MANUFACTURE_YEAR'] AS manufacture_year, text['TAIL_NUM'] AS tail_num,
           number['NUMBER_OF_SEATS'] AS number_of_seats
    FROM reply_values WHERE endpoint = 'aircraft'
),
downloaded_airports AS (
    SELECT * FROM (
        SELECT airport_id AS origin_airport_id,
               object ->> 'DISPLAY_AIRPORT_NAME' AS display_airport_name,
               object ->> 'ORIGIN_CITY_NAME' AS origin_city_name, object ->> 'NAME' AS name
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS object FROM replies)
        WHERE endpoint = 'airport' AND status = 200 AND json_type(object) = 'OBJECT'
        QUALIFY row_number() OVER (
            PARTITION BY airport_id ORDER BY fetched_at DESC, reply_id DESC) = 1
            AND (object ->> 'error') IS NULL
    )
    WHERE COLUMNS(*) IS NOT NULL
)
