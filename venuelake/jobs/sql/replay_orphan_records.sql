WITH {{shared/records}}, {{shared/menu_parents}}
SELECT record_id,
    (SELECT coalesce(max(id), 0) FROM menu_items) + (SELECT count(*) FROM adopted)
        + row_number() OVER (ORDER BY record_id) AS id,
    m.uuid, name, min(parents.id) AS restaurant_id
FROM menu_records m ANTI JOIN adopted USING (record_id) JOIN parents ON parents.uuid = parent_uuid
GROUP BY record_id, m.uuid, name
