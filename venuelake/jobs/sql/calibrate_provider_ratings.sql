WITH latest AS (
    SELECT provider, latitude, longitude, max_by(rating, id) AS rating FROM restaurants WHERE rating > 0 GROUP BY ALL
),
fitted AS (
    SELECT own.provider, own.rating AS x, standard.rating AS y,
        if(min(x) OVER peers < max(x) OVER peers, regr_slope(y, x) OVER peers, NULL) AS slope,
        avg(y) OVER peers - slope * avg(x) OVER peers AS intercept
    FROM latest own JOIN latest standard USING (latitude, longitude)
    WHERE own.provider != 'google_restaurant' AND standard.provider = 'google_restaurant'
    WINDOW peers AS (PARTITION BY own.provider)
)
SELECT provider, count(*) AS pairs, slope, intercept, sqrt(avg((y - slope * x - intercept) ** 2)) AS rmse
FROM fitted
GROUP BY ALL
