-- The mean salary per region and portal.
SELECT region, source, avg(salary_offer) AS avg_offer, count(salary_offer) AS offers
FROM job_listings
WHERE region IS NOT NULL AND source IS NOT NULL
GROUP BY region, source
