WITH {{shared/merge}},
line_ups AS (SELECT list(DISTINCT provider) AS names FROM restaurants JOIN venue_of USING (id) GROUP BY survivor_id),
providers AS (SELECT DISTINCT provider FROM restaurants)
SELECT a.provider, b.provider AS other_provider,
    count(*) FILTER (a.provider IN names) AS venues,
    count(*) FILTER (a.provider IN names AND b.provider IN names) AS shared,
    count(*) FILTER (names = [a.provider]) AS exclusive,
    shared / count(*) AS jaccard
FROM providers a JOIN providers b ON a.provider != b.provider JOIN line_ups ON a.provider IN names OR b.provider IN names
GROUP BY a.provider, b.provider
