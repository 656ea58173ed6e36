WITH months AS (
    SELECT strftime(unnest(range(DATE '2019-01-01', DATE '2020-04-01', INTERVAL 1 MONTH)), '%Y-%m')
           AS request_month
),
requests AS (
    SELECT 'flight' AS endpoint, origin_airport_id AS airport_id, request_month
    FROM airports, months
    UNION ALL SELECT 'airport', origin_airport_id, NULL FROM airports
    UNION ALL SELECT 'weather', NULL, request_month FROM months
    UNION ALL SELECT 'aircraft', NULL, NULL
),
states AS (
    SELECT q.*, count(reply_id) AS attempts,
           CASE WHEN bool_or(status = 200 AND CASE WHEN q.endpoint <> 'airport' THEN readable
                                  WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END)
                THEN 'landed'
                WHEN bool_or(status = 204) THEN 'empty'
                WHEN count(reply_id) > 0 THEN 'failed' ELSE 'missing' END AS state
    FROM requests q
    LEFT JOIN replies r ON r.endpoint = q.endpoint
                       AND (q.airport_id IS NULL OR r.airport_id = q.airport_id)
                       AND (q.request_month IS NULL OR r.request_month = q.request_month)
    GROUP BY 1, 2, 3
)
SELECT *, state IN ('failed', 'missing') AND NOT (endpoint = 'flight' AND airport_id IN (
              SELECT airport_id FROM states
              WHERE endpoint = 'flight' AND request_month = '2019-02' AND state = 'empty')) AS due
FROM states
