SELECT week, max(loaded_at)::DATE AS last_loaded_on FROM priced GROUP BY week
