SELECT id, restaurant_id, uuid, name, if(uuid IS NULL, 1, count(*) OVER copies) AS copies,
    uuid IS NOT NULL AND id > min(id) OVER (PARTITION BY uuid) AS lost_if_global
FROM menu_items
WINDOW copies AS (PARTITION BY restaurant_id, uuid)
QUALIFY uuid IS NULL OR id = min(id) OVER copies
