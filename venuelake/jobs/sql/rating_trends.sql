WITH daily AS (
    SELECT provider, uuid, created_at::DATE AS day, last(rating ORDER BY created_at, id) AS rating
    FROM rating_log
    WHERE created_at IS NOT NULL AND rating > 0
    GROUP BY ALL
)
SELECT *, lag(rating) OVER series AS previous_rating, (day - lag(day) OVER series)::INT AS days_since,
    avg(rating) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS mean_28d
FROM daily
WINDOW series AS (PARTITION BY provider, uuid ORDER BY day)
