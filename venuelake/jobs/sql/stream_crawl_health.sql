WITH {{shared/attempts}}
SELECT provider, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (is_usable) AS usable, count(*) FILTER (is_blocked) AS blocked,
    count(*) FILTER (NOT is_usable AND NOT is_blocked) AS failed, usable / count(*) < 0.8 AS alert
FROM attempts
GROUP BY provider, hour_start
