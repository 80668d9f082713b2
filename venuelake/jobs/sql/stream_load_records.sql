WITH {{shared/records}}, {{shared/menu_parents}}
SELECT record_id,
    CASE WHEN sheet = 'restaurants' THEN 'restaurant' WHEN adopted.id IS NOT NULL THEN 'menu_item'
        WHEN sheet = 'menu_items' THEN 'orphan' ELSE 'rejected' END AS outcome,
    if(sheet = 'restaurants', {{shared/last_issued_id}} + arrival, adopted.id) AS id,
    restaurant_id
FROM delivered LEFT JOIN sound USING (record_id) LEFT JOIN adopted USING (record_id)
