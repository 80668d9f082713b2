SELECT min(id) AS survivor_id, min_by(r.name, id) AS name, min_by(r.address, id) AS address, count(*) AS members,
    list(id ORDER BY id) AS member_ids, avg(rating) AS mean_rating
FROM restaurants r
WHERE r.name IS NOT NULL AND r.address IS NOT NULL
GROUP BY lower(strip_accents(r.name)), lower(strip_accents(r.address))
HAVING count(*) > 1
