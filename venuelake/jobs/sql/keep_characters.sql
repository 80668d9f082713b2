WITH {{shared/records}}
SELECT record_id,
    regexp_replace(doc ->> 'price', '[^0-9.]', '', 'g') AS price_digits,
    regexp_replace(doc ->> 'phone number', '[^0-9.]', '', 'g') AS phone_digits,
    regexp_replace(doc ->> 'name', '[^A-Za-z_]', '', 'g') AS name_letters
FROM sound
