SELECT actor_id, actor_payload, position, if(position <= n // 5, '20%', '80%') AS segment,
       100 * coalesce(sum(actor_payload) OVER (PARTITION BY segment), 0) / total AS segment_share
FROM ranked_actors
