WITH months AS (
    SELECT airport_id,
           unnest(range(DATE '2019-01-01', DATE '2020-04-01', INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM (SELECT DISTINCT airport_id FROM api_replies WHERE airport_id IS NOT NULL)
),
states AS (
    SELECT m.airport_id, month_start, count(reply_id) AS attempts,
           CASE WHEN bool_or(status = 200 AND readable) THEN 'landed'
                WHEN bool_or(status = 204) THEN 'empty'
                WHEN count(reply_id) > 0 THEN 'failed' ELSE 'missing' END AS state
    FROM months m
    LEFT JOIN replies r ON r.endpoint = 'flight' AND r.airport_id = m.airport_id
                       AND r.request_month = strftime(month_start, '%Y-%m')
    GROUP BY 1, 2
)
SELECT *, bool_or(month_start = DATE '2019-02-01' AND state = 'empty')
          OVER (PARTITION BY airport_id) AS skipped
FROM states
