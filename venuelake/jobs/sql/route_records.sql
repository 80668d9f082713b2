WITH {{shared/records}}
SELECT record_id, spider,
    CASE WHEN doc IS NULL THEN 'bad_json' WHEN coalesce(doc ->> 'SHEET', '') = '' THEN 'no_sheet'
        WHEN coalesce(doc ->> 'uuid', '') = '' THEN 'no_uuid' END AS reason,
    if(reason IS NULL, doc ->> 'SHEET', NULL) AS destination,
    deliveries
FROM delivered
