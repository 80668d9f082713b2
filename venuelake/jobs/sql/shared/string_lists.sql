-- Every restaurant with the strings of its types and images lists.
listed AS (
    SELECT *,
        [x ->> '$' FOR x IN coalesce(if(json_valid(types), types, NULL) -> '$[*]', []) IF json_type(x) = 'VARCHAR'] AS type_list,
        [x ->> '$' FOR x IN coalesce(if(json_valid(images), images, NULL) -> '$[*]', []) IF json_type(x) = 'VARCHAR'] AS image_list
    FROM restaurants
)
