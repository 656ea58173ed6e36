SELECT percent::INT AS actor_pct, count(actor_id) AS actors,
       coalesce(sum(actor_payload), 0)::DECIMAL(28, 2) AS revenue,
       100 * revenue / (SELECT any_value(total) FROM ranked_actors) AS revenue_pct
FROM range(1, 101) steps(percent) LEFT JOIN ranked_actors ON position <= n * percent // 100
GROUP BY percent
