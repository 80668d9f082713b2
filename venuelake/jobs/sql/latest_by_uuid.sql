SELECT uuid, id AS latest_id, min(id) OVER loads AS first_id, count(*) OVER loads AS loads,
    provider, name, address, rating, scraping_date
FROM restaurants
WHERE uuid IS NOT NULL
WINDOW loads AS (PARTITION BY uuid)
QUALIFY id = max(id) OVER loads
