WITH {{shared/attempts}},
paged AS (
    SELECT *, row_number() OVER page = 1 AS stands_for_page, count(*) OVER page AS tries,
        bool_or(is_usable) OVER page AS fetched
    FROM attempts
    WINDOW page AS (PARTITION BY provider, run_id, kind, entity_key, page_chain, page)
)
SELECT provider, run_id, kind, count(*) AS attempts, count(*) FILTER (is_blocked) AS blocked,
    count(*) FILTER (stands_for_page) AS pages,
    count(*) FILTER (stands_for_page AND tries > 1) AS retried_pages,
    count(*) FILTER (stands_for_page AND NOT fetched) AS lost_pages,
    max(tries) AS max_attempts, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM paged
GROUP BY provider, run_id, kind
