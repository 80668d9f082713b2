WITH {{shared/records}}, {{shared/best_geocodes}},
latest AS (
    SELECT r.*, latitude, longitude, min(record_id) OVER (PARTITION BY uuid) AS since,
        (SELECT min(id) FROM restaurants WHERE uuid = r.uuid) AS stored_id
    FROM restaurant_records r LEFT JOIN best ON best.address = asked_address
    QUALIFY record_id = max(record_id) OVER (PARTITION BY uuid)
)
SELECT coalesce(stored_id, {{shared/last_issued_id}} + row_number() OVER (PARTITION BY stored_id ORDER BY since)) AS id,
    if(stored_id IS NULL, 'inserted', 'updated') AS action,
    provider, uuid, name, address, description, rating, scraping_date, latitude, longitude, url
FROM latest
UNION ALL
SELECT id, 'kept', provider, uuid, name, address, description, rating, scraping_date, latitude, longitude, url
FROM restaurants ANTI JOIN latest ON stored_id = id
