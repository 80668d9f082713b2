SELECT id, uuid, restaurant_id, name, count(*) OVER dish AS copies, max(scraping_date) OVER dish AS last_seen
FROM menu_items
WINDOW dish AS (PARTITION BY uuid, if(uuid IS NULL, id, NULL))
QUALIFY id = min(id) OVER dish
