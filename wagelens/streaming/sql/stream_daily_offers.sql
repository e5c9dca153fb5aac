-- Offers per day, region and portal.
SELECT
    scraped_at::DATE AS day,
    region,
    source,
    count(*) AS offers,
    count(job_title) AS with_title,
    avg(salary_offer) AS avg_offer
FROM job_listings
GROUP BY ALL
