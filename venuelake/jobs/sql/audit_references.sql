SELECT if(r.id IS NULL, 'menu_without_parent', 'menu_stale_uuid') AS rule, m.id AS row_id, restaurant_id
FROM menu_items m LEFT JOIN restaurants r ON r.id = restaurant_id
WHERE r.id IS NULL OR r.uuid IS DISTINCT FROM restaurant_uuid
UNION ALL
SELECT if(r.id IS NULL, 'rating_without_parent', 'rating_stale_uuid'), l.id, restaurant_id
FROM rating_log l LEFT JOIN restaurants r ON r.id = restaurant_id
WHERE r.id IS NULL OR r.uuid IS DISTINCT FROM restaurant_uuid
UNION ALL
SELECT 'restaurant_without_rating', r.id, r.id FROM restaurants r ANTI JOIN rating_log ON restaurant_id = r.id
