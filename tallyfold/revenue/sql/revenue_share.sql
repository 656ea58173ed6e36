SELECT actor_id, 100 * actor_payload::DOUBLE / total AS share FROM ranked_actors
