-- The two merge passes. "venue_of" maps every restaurant to its survivor; "venues" holds the survivors.
sited AS (
    SELECT *, if(latitude IS NULL OR longitude IS NULL, id, min(id) OVER (PARTITION BY latitude, longitude)) AS site_id
    FROM restaurants
),
sites AS (
    SELECT site_id, avg(rating) AS rating, first(name ORDER BY id) AS name, first(address ORDER BY id) AS address,
        if(count(*) > 1, md5(string_agg(id, ', ' ORDER BY id)), first(uuid)) AS uuid
    FROM sited
    GROUP BY site_id
),
named AS (
    SELECT *, if(name IS NULL OR address IS NULL, site_id, min(site_id) OVER namesakes) AS survivor_id
    FROM sites
    WINDOW namesakes AS (PARTITION BY lower(strip_accents(name)), lower(strip_accents(address)))
),
venues AS (
    SELECT survivor_id, avg(rating) AS rating,
        if(count(*) > 1, md5(string_agg(site_id, ', ' ORDER BY site_id)), first(uuid)) AS uuid
    FROM named
    GROUP BY survivor_id
),
venue_of AS (
    SELECT id, survivor_id, count(*) OVER (PARTITION BY survivor_id) AS merged_rows
    FROM sited JOIN named USING (site_id)
)
