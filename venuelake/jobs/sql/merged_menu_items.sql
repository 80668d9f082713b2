WITH {{shared/merge}}
SELECT m.id, uuid, restaurant_uuid, name, coalesce(survivor_id, m.restaurant_id) AS restaurant_id,
    coalesce(survivor_id != m.restaurant_id, false) AS moved
FROM menu_items m LEFT JOIN venue_of ON venue_of.id = m.restaurant_id
QUALIFY uuid IS NULL OR m.id = min(m.id) OVER (PARTITION BY uuid)
