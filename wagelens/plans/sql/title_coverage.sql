-- The share of offers that have a title.
SELECT
    count(job_title) AS with_title,
    count(*) AS offers,
    round(with_title * 1000 / nullif(offers, 0)) / 10 AS percentage
FROM job_listings
