WITH {{shared/records}}, {{shared/best_geocodes}},
points AS (
    SELECT record_id, best.latitude AS lat, best.longitude AS lon,
        try_cast(doc ->> 'latitude' AS DOUBLE) AS own_lat, try_cast(doc ->> 'longitude' AS DOUBLE) AS own_lon,
        CASE WHEN lat IS NOT NULL THEN 'geocoder' WHEN own_lat + own_lon IS NOT NULL THEN 'provider' ELSE 'none' END AS source
    FROM restaurant_records LEFT JOIN best ON best.address = asked_address
)
SELECT record_id, if(source = 'provider', own_lat, lat) AS latitude, if(source = 'provider', own_lon, lon) AS longitude,
    source,
    2 * 6371000 * asin(sqrt(
        sin(radians(lat - own_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(own_lat)) * sin(radians(lon - own_lon) / 2) ** 2
    )) AS offset_m
FROM points
