-- Each title's offers against the wages of the regions that advertise it.
WITH official AS (SELECT region, avg(value) AS wage FROM wages_by_region WHERE isfinite(value) GROUP BY region)
SELECT
    job_title,
    count(*) AS offers,
    count(DISTINCT region) AS regions,
    avg(salary_offer) AS avg_offer,
    median(salary_offer) AS median_offer,
    avg(wage) AS avg_wage,
    count(*) FILTER (salary_offer > wage) AS offers_above,
    avg_offer / nullif(avg_wage, 0) AS pay_ratio
FROM job_listings JOIN official USING (region)
WHERE job_title IS NOT NULL AND salary_offer IS NOT NULL
GROUP BY job_title
