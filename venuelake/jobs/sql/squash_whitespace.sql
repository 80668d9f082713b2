SELECT id,
    trim(regexp_replace(
        replace(regexp_replace(COLUMNS(['name', 'address', 'description']), '[\t\r]', '', 'g'), chr(10), ', '),
        '[\s\p{Z}\x0B\x85]+', ' ', 'g'
    )) AS "\0"
FROM restaurants
