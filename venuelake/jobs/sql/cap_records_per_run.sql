SELECT record_id, spider, run_id, row_number() OVER (PARTITION BY spider, run_id ORDER BY record_id) AS position,
    spider NOT IN ('tripadvisor', 'yelp_com') OR position <= 20000 AS kept
FROM (SELECT DISTINCT record_id, spider, run_id FROM spider_records)
