-- Every advert with its first and last sighting.
SELECT
    source,
    region,
    job_title,
    salary_offer,
    min(scraped_at) AS first_seen,
    max(scraped_at) AS last_seen,
    count(*) AS sightings
FROM job_listings
WHERE source IS NOT NULL AND region IS NOT NULL AND job_title IS NOT NULL AND salary_offer IS NOT NULL
GROUP BY ALL
