WITH {{shared/records}},
parents AS (SELECT uuid AS parent_uuid, min(id) AS restaurant_id FROM restaurants GROUP BY uuid),
latest AS (
    SELECT *, min(record_id) OVER (PARTITION BY uuid) AS since,
        (SELECT min(id) FROM menu_items WHERE uuid = r.uuid) AS stored_id
    FROM menu_records r JOIN parents USING (parent_uuid)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY uuid)
)
SELECT
    coalesce(
        stored_id, (SELECT coalesce(max(id), 0) FROM menu_items) + row_number() OVER (PARTITION BY stored_id ORDER BY since)
    ) AS id,
    if(stored_id IS NULL, 'inserted', 'updated') AS action,
    uuid, restaurant_uuid, name, description, scraping_date, restaurant_id
FROM latest
UNION ALL
SELECT id, 'kept', uuid, restaurant_uuid, name, description, scraping_date, restaurant_id
FROM menu_items ANTI JOIN latest ON stored_id = id
