"""Schemas for the input and catalog tables. Timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    "captures": """
        capture_id bigint, run_id bigint, provider string, kind string, entity_key string, chain string,
        page_no int, url string, final_url string, status int, fetched_at timestamp_ntz, body string""",
    "spider_records": """
        record_id bigint, run_id bigint, spider string, emitted_at timestamp_ntz, payload string""",
    "restaurants": """
        id bigint, provider string, uuid string, name string, address string, description string,
        rating double, scraping_date date, latitude double, longitude double,
        location struct<x: double, y: double>, types string, url string, open_closed_time string,
        images string""",
    "menu_items": """
        id bigint, uuid string, restaurant_uuid string, name string, description string, images string,
        scraping_date date, rating double, restaurant_id bigint""",
    "rating_log": """
        id bigint, uuid string, provider string, rating double, restaurant_id bigint,
        restaurant_uuid string, latitude double, longitude double, created_at timestamp_ntz""",
    "geocoder_replies": "reply_id bigint, address string, status int, body string",
    "geocodes": "address string, rank int, latitude double, longitude double",
    "match_reviews": """
        review_id bigint, left_id bigint, right_id bigint, same_venue boolean, reviewed_at timestamp_ntz""",
    "dish_reviews": """
        review_id bigint, left_id bigint, right_id bigint, same_dish boolean, reviewed_at timestamp_ntz""",
    "search_places": "provider string, place string",
    "pages": "page_id bigint, url string, html string",
}

# Job state tables stored in a catalog. Jobs may read them before the first write.
JOB_SCHEMAS = {
    # Maps each restaurant removed by a merge to its surviving row and the merge that removed it.
    "id_map": "id bigint, survivor_id bigint, removed_by_merge int",
    # Maps each uuid replaced or removed by a merge to the surviving restaurant.
    "former_uuids": "uuid string, survivor_id bigint",
    # Log of geocoding requests, with attempts numbered from 1 per address.
    "geocoder_requests": "address string, attempt bigint, outcome string, latitude double, longitude double",
    # Coordinates assigned to each restaurant record at ingestion, and the number of requests needed.
    "record_geocodes": "record_id bigint, outcome string, latitude double, longitude double, requests int",
    # Records loaded into an additional sheet's table, with their row ID in that table.
    "loaded_sheet_records": "record_id bigint, sheet string, id bigint",
    # Metadata for each additional sheet: its last ID, its columns and the record that introduced each column.
    "sheets": """
        sheet string, last_id bigint,
        columns array<struct<column_name: string, column_type: string, first_record_id: bigint>>""",
}

# Parent tables come first: menu and rating rows have foreign keys to restaurants.
CATALOG_TABLES = ("restaurants", "menu_items", "rating_log")
