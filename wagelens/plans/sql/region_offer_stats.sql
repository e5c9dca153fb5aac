-- The salaries of each region.
SELECT
    region,
    avg(salary_offer) AS avg_offer,
    median(salary_offer) AS median_offer,
    min(salary_offer) AS min_offer,
    max(salary_offer) AS max_offer,
    count(salary_offer) AS offers
FROM job_listings
WHERE region IS NOT NULL
GROUP BY region
