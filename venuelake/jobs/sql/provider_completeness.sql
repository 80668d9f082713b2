WITH {{shared/string_lists}}
SELECT provider, scraping_date, count(*) AS loads, count(DISTINCT uuid) AS distinct_uuids,
    count(*) FILTER (regexp_replace(name, {{shared/padding}}, '') != '') AS with_name,
    count(*) FILTER (regexp_replace(address, {{shared/padding}}, '') != '') AS with_address,
    count(*) FILTER (regexp_replace(description, {{shared/padding}}, '') != '') AS with_description,
    count(*) FILTER (rating > 0) AS with_rating,
    count(latitude + longitude) AS with_point,
    count(*) FILTER (list_max(type_list) != '') AS with_types,
    count(*) FILTER (list_max(image_list) != '') AS with_images,
    count(*) FILTER (len(json_keys(if(json_valid(open_closed_time), open_closed_time, NULL))) > 0) AS with_hours
FROM listed
GROUP BY provider, scraping_date
