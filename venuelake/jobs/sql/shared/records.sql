-- The record feed. "sound" holds each restaurant and menu record once, with its text in stored form.
delivered AS (
    SELECT record_id, spider, count(*) AS deliveries,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS doc
    FROM spider_records
    GROUP BY record_id, spider, payload
),
sound AS (
    SELECT record_id, spider, doc, (doc ->> 'SHEET') AS sheet,
        row_number() OVER (PARTITION BY (doc ->> 'SHEET') ORDER BY record_id) AS arrival,
        replace(doc ->> 'uuid', '\', '') AS uuid,
        coalesce(replace(doc ->> 'provider', '\', ''), '') AS provider,
        coalesce(replace(doc ->> 'name', '\', ''), '') AS name,
        coalesce(replace(doc ->> 'address', '\', ''), '') AS address,
        coalesce(replace(doc ->> 'description', '\', ''), '') AS description,
        coalesce(replace(doc ->> 'url', '\', ''), '') AS url,
        coalesce(replace(doc ->> 'restaurant uuid', '\', ''), '') AS restaurant_uuid,
        (doc ->> 'address') AS asked_address,
        (doc ->> 'restaurant_id') AS parent_uuid,
        try_cast(doc ->> 'rating' AS DOUBLE) AS rating,
        try_cast(regexp_extract(doc ->> 'scraping date', '^\d{4}-\d\d-\d\d$') AS DATE) AS scraping_date,
        (doc ->> '$.types[*]') AS types,
        (doc ->> '$.images[*]') AS images
    FROM delivered
    WHERE (doc ->> 'SHEET') IN ('restaurants', 'menu_items') AND (doc ->> 'uuid') != ''
),
restaurant_records AS (SELECT * FROM sound WHERE sheet = 'restaurants'),
menu_records AS (SELECT * FROM sound WHERE sheet = 'menu_items')
