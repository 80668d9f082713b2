-- The menu records that have a stored or earlier parent, with their new ids.
parents AS (
    SELECT uuid, id, NULL AS since FROM restaurants
    UNION ALL
    SELECT uuid, {{shared/last_issued_id}} + arrival, record_id FROM restaurant_records
),
adopted AS (
    SELECT record_id, min(parents.id) AS restaurant_id,
        (SELECT coalesce(max(id), 0) FROM menu_items) + row_number() OVER (ORDER BY record_id) AS id
    FROM menu_records JOIN parents ON parents.uuid = parent_uuid AND (since IS NULL OR since < record_id)
    GROUP BY record_id
)
