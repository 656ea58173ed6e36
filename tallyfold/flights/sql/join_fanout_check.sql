WITH matches AS (
    SELECT 'aircraft' AS lookup, count(a.id) AS n
    FROM flight f LEFT JOIN aircraft a USING (tail_num) GROUP BY f.id
    UNION ALL
    SELECT 'origin', count(a.id)
    FROM flight f LEFT JOIN airport_list a USING (origin_airport_id) GROUP BY f.id
    UNION ALL
    SELECT 'destination', count(a.id)
    FROM flight f LEFT JOIN airport_list a ON a.origin_airport_id = f.dest_airport_id GROUP BY f.id
)
SELECT lookup, count(n) AS flights, count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied,
       coalesce(sum(n - 1) FILTER (n > 1), 0)::BIGINT AS extra_rows
FROM unnest(['aircraft', 'origin', 'destination']) names(lookup) LEFT JOIN matches USING (lookup)
GROUP BY lookup
