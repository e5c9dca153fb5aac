-- The mean offer per region and portal as an amount.
SELECT
    region,
    source,
    try_cast(avg(salary_offer)::VARCHAR AS DECIMAL(10, 2)) AS avg_offer,
    count(salary_offer) AS offers
FROM job_listings
WHERE region IS NOT NULL AND source IS NOT NULL
GROUP BY region, source
