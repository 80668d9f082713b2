coalesce(greatest((SELECT max(id) FROM restaurants), (SELECT max(restaurant_id) FROM rating_log)), 0)
