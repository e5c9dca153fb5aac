-- Offers and salaries per portal.
SELECT
    source,
    count(*) AS offers,
    avg(salary_offer) AS avg_salary,
    min(salary_offer) AS min_salary,
    max(salary_offer) AS max_salary
FROM job_listings
GROUP BY source
