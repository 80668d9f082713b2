WITH {{shared/best_geocodes}}
SELECT id, coalesce(best.latitude, r.latitude) AS latitude, coalesce(best.longitude, r.longitude) AS longitude,
    CASE WHEN r.latitude + r.longitude IS NOT NULL THEN 'kept' WHEN best.address IS NOT NULL THEN 'filled'
        ELSE 'unresolved' END AS action
FROM restaurants r LEFT JOIN best ON best.address = r.address AND r.latitude + r.longitude IS NULL
