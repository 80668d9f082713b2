WITH stored AS (SELECT *, coalesce(scraping_date < DATE '2024-04-01', false) AS early FROM restaurants),
first_merge AS (
    WITH restaurants AS (SELECT * FROM stored WHERE early), {{shared/merge}}
    SELECT * FROM venue_of JOIN venues USING (survivor_id)
),
second_merge AS (
    WITH restaurants AS (
        SELECT s.* REPLACE (f.uuid AS uuid, f.rating AS rating)
        FROM stored s JOIN first_merge f ON f.id = s.id AND f.id = survivor_id
        UNION ALL
        SELECT * FROM stored WHERE NOT early
    ), {{shared/merge}}
    SELECT * FROM venue_of JOIN venues USING (survivor_id)
)
SELECT stored.id, b.survivor_id, b.uuid AS survivor_uuid, b.rating AS survivor_rating,
    CASE WHEN a.survivor_id != stored.id THEN 1 WHEN b.survivor_id != stored.id THEN 2 END AS removed_in_round
FROM stored LEFT JOIN first_merge a ON a.id = stored.id JOIN second_merge b ON b.id = coalesce(a.survivor_id, stored.id)
