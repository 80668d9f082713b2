WITH cells AS (
    SELECT 'restaurants' AS table_name, unnest(['open_closed_time', 'images', 'types']) AS column_name,
        unnest([open_closed_time, images, types]) AS content, id
    FROM restaurants
    UNION ALL
    SELECT 'menu_items', 'images', images, id FROM menu_items
),
checked AS (
    SELECT *, CASE WHEN content IS NULL THEN 'null' WHEN NOT json_valid(content) THEN 'malformed'
        WHEN column_name != 'open_closed_time' AND json_type(content) != 'ARRAY' THEN 'wrong_type' END AS rule
    FROM cells
)
SELECT table_name, column_name, count(*) AS total, count(*) FILTER (rule = 'null') AS nulls,
    count(*) FILTER (rule = 'malformed') AS malformed, count(*) FILTER (rule = 'wrong_type') AS wrong_type,
    min(id) FILTER (rule IS NOT NULL) AS first_bad_id, count(rule) = 0 AS passed
FROM checked
GROUP BY table_name, column_name
