WITH loads AS (
    SELECT *, row_number() OVER series AS position, count(*) OVER (PARTITION BY provider, uuid) AS total
    FROM restaurants
    WHERE uuid IS NOT NULL AND scraping_date IS NOT NULL
    WINDOW series AS (PARTITION BY provider, uuid ORDER BY scraping_date, id)
    QUALIFY [name, address, open_closed_time] IS DISTINCT FROM lag([name, address, open_closed_time]) OVER series
)
SELECT provider, uuid, (row_number() OVER versions)::INT AS version, id AS first_id, name, address, open_closed_time,
    coalesce(lead(position) OVER versions, total + 1) - position AS loads,
    scraping_date AS valid_from, lead(scraping_date) OVER versions AS valid_to
FROM loads
WINDOW versions AS (PARTITION BY provider, uuid ORDER BY position)
