WITH {{shared/merge}}
SELECT r.id, r.uuid, r.rating, restaurant_id, if(merged_rows > 1, venues.uuid, restaurant_uuid) AS restaurant_uuid,
    survivor_id
FROM rating_log r LEFT JOIN venue_of ON venue_of.id = restaurant_id LEFT JOIN venues USING (survivor_id)
