SELECT latitude, longitude, min(id) AS survivor_id, count(*) AS members, list(id ORDER BY id) AS member_ids,
    avg(rating) AS mean_rating, count(DISTINCT lower(strip_accents(name))) AS distinct_names
FROM restaurants
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
HAVING count(*) > 1
