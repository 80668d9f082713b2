WITH {{shared/records}},
firsts AS (SELECT (doc ->> 'uuid') AS parent_uuid, min(record_id) AS parent_record_id FROM restaurant_records GROUP BY 1)
SELECT record_id, spider, (doc ->> 'uuid') AS uuid, parent_uuid,
    CASE WHEN parent_uuid IS NULL THEN 'no_parent_key' WHEN parent_record_id IS NOT NULL THEN 'parent_later'
        ELSE 'parent_unknown' END AS reason,
    parent_record_id
FROM menu_records LEFT JOIN firsts USING (parent_uuid) ANTI JOIN restaurants r ON r.uuid = parent_uuid
WHERE parent_record_id IS NULL OR parent_record_id > record_id
