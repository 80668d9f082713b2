WITH {{shared/records}}, {{shared/best_geocodes}}
SELECT record_id, {{shared/last_issued_id}} + arrival AS id, provider, uuid, name, r.address, description, rating,
    types, url, images, scraping_date, latitude, longitude,
    if(json_type(doc, 'open_closed_time') = 'OBJECT', doc ->> 'open_closed_time', '{}') AS open_closed_time
FROM restaurant_records r LEFT JOIN best ON best.address = asked_address
