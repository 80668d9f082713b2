WITH {{shared/records}}, {{shared/menu_parents}}
SELECT record_id, id, uuid, restaurant_uuid, name, description, images, scraping_date, rating, restaurant_id
FROM menu_records JOIN adopted USING (record_id)
