-- Every capture with its page and whether it is blocked or usable.
attempts AS (
    SELECT *,
        if(kind IN ('suggest', 'geocode', 'listing'), chain, NULL) AS page_chain,
        if(kind = 'detail', NULL, page_no) AS page,
        provider = 'yelp_com' AND coalesce(status = 503 OR regexp_matches(
            regexp_replace(body, '(?s)<!--.*?-->|<script.*?</script>', '', 'g'),
            '<h1( [^>]*)?>This page is not available</h1>|<p( [^>]*)?>Oops! Something went wrong\. Please try again\.</p>'
        ), false) AS is_blocked,
        coalesce(status = 200 AND body != '', false) AND NOT is_blocked AS is_usable
    FROM captures
)
