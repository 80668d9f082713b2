WITH dishes AS (
    SELECT *, dense_rank() OVER (PARTITION BY restaurant_id ORDER BY scraping_date) AS load_no
    FROM menu_items
    WHERE restaurant_id IS NOT NULL AND uuid IS NOT NULL AND scraping_date IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY restaurant_id, scraping_date, uuid)
),
loads AS (
    SELECT restaurant_id, load_no, scraping_date,
        lag(scraping_date) OVER (PARTITION BY restaurant_id ORDER BY load_no) AS previous_date
    FROM dishes
    GROUP BY restaurant_id, load_no, scraping_date
),
differences AS (
    SELECT restaurant_id, load_no, uuid, if(later.id IS NULL, earlier.name, later.name) AS name,
        CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            WHEN [earlier.name, earlier.description] IS DISTINCT FROM [later.name, later.description] THEN 'edited'
        END AS change
    FROM dishes later
    FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no) FROM dishes) earlier USING (restaurant_id, load_no, uuid)
)
SELECT restaurant_id, scraping_date, uuid, change, previous_date, name
FROM differences JOIN loads USING (restaurant_id, load_no)
WHERE change IS NOT NULL AND load_no > 1
