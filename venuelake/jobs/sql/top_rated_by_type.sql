WITH {{shared/string_lists}},
latest AS (SELECT * FROM listed WHERE uuid IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY provider, uuid)),
entries AS (
    SELECT DISTINCT provider, lower(regexp_replace(unnest(type_list), {{shared/padding}}, '', 'g')) AS category,
        id, name, rating
    FROM latest
    WHERE rating > 0
)
SELECT provider, category, (row_number() OVER (PARTITION BY provider, category ORDER BY rating DESC, id))::INT AS place,
    id, name, rating
FROM entries
WHERE category != ''
QUALIFY place <= 10
