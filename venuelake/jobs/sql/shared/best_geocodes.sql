-- Each address's best answer.
best AS (
    SELECT address, latitude, longitude
    FROM geocodes
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY rank, latitude, longitude) = 1
)
