WITH {{shared/merge}},
kept AS (SELECT * FROM menu_items QUALIFY uuid IS NULL OR id = min(id) OVER (PARTITION BY uuid)),
menus AS (SELECT survivor_id, count(*) AS dishes FROM kept JOIN venue_of ON venue_of.id = restaurant_id GROUP BY ALL)
SELECT id, provider, venues.uuid, name, address, venues.rating, latitude, longitude, merged_rows,
    coalesce(dishes, 0) AS menu_count
FROM restaurants JOIN venue_of USING (id) JOIN venues USING (survivor_id) LEFT JOIN menus USING (survivor_id)
WHERE id = survivor_id
