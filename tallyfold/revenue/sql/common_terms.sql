-- The actors from the highest revenue down, with their number and their total revenue.
ranked_actors AS (
    SELECT *, row_number() OVER (ORDER BY actor_payload DESC NULLS LAST, actor_id) AS position,
           count(*) OVER () AS n, nullif(sum(actor_payload) OVER (), 0)::DOUBLE AS total
    FROM actor_analytics
)
