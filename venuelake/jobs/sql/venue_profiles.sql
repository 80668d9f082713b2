WITH {{shared/merge}}, {{shared/string_lists}},
menus AS (
    SELECT survivor_id, count(DISTINCT nullif(lower(regexp_replace(name, {{shared/padding}}, '', 'g')), '')) AS dishes
    FROM menu_items JOIN venue_of ON venue_of.id = restaurant_id
    GROUP BY survivor_id
)
SELECT survivor_id AS id,
    max_by(name, listed.id) FILTER (regexp_replace(name, {{shared/padding}}, '') != '') AS name,
    max_by(address, listed.id) FILTER (regexp_replace(address, {{shared/padding}}, '') != '') AS address,
    max_by(description, listed.id) FILTER (regexp_replace(description, {{shared/padding}}, '') != '') AS description,
    list_sort(list(DISTINCT provider)) AS providers,
    list_sort(list_distinct(flatten(list(type_list)))) AS types,
    len(list_distinct([x FOR x IN flatten(list(image_list)) IF x != ''])) AS images,
    coalesce(max(dishes), 0) AS dishes,
    max(scraping_date) AS last_seen
FROM listed JOIN venue_of USING (id) LEFT JOIN menus USING (survivor_id)
GROUP BY survivor_id
