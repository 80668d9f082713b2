SELECT provider, uuid, id AS rating_id, rating, created_at, count(*) OVER listing AS observations,
    avg(rating) OVER listing AS mean_rating
FROM rating_log
WINDOW listing AS (PARTITION BY provider, uuid)
QUALIFY row_number() OVER (listing ORDER BY created_at DESC NULLS LAST, id DESC) = 1
