WITH {{shared/records}}, {{shared/best_geocodes}},
mentions AS (
    SELECT asked_address AS address, true AS incoming FROM restaurant_records
    UNION ALL
    SELECT address, false FROM restaurants WHERE latitude IS NULL OR longitude IS NULL
)
SELECT address, count(*) FILTER (incoming) AS records, count(*) FILTER (NOT incoming) AS stored_rows,
    address IN (SELECT address FROM geocodes) AS asked_before
FROM mentions ANTI JOIN best USING (address)
WHERE regexp_replace(address, {{shared/padding}}, '') != ''
GROUP BY address
