WITH stripped AS (
    SELECT id, regexp_replace(replace(coalesce(description, ''), '</', ' ^</'), '<[^\n]*?>', '', 'g') AS plain
    FROM restaurants
),
split AS (
    SELECT id, [trim(regexp_replace(line, '[\s\p{Z}\x0B\x85]+', ' ', 'g')) FOR line IN string_split(plain, '^')] AS lines
    FROM stripped
)
SELECT id, coalesce(array_to_string([line FOR line IN lines IF line != ''], chr(10)), '') AS text FROM split
