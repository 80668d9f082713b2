SELECT lower(regexp_replace(name, {{shared/padding}}, '', 'g')) AS dish, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM menu_items
WHERE dish != ''
GROUP BY dish
QUALIFY estimated_rows * 500 >= total_rows
