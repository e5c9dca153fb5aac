-- Each portal's offers, split at pauses of more than 60 minutes.
WITH pauses AS (
    SELECT *, scraped_at - lag(scraped_at) OVER (PARTITION BY source ORDER BY scraped_at) > INTERVAL 60 MINUTE AS paused
    FROM job_listings
    WHERE source IS NOT NULL
),
sessions AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY source ORDER BY scraped_at) AS number FROM pauses)
SELECT
    source,
    min(scraped_at) AS session_start,
    max(scraped_at) AS session_end,
    count(*) AS offers,
    count(DISTINCT nullif(region, 'Neznamy')) AS regions
FROM sessions
GROUP BY source, number
