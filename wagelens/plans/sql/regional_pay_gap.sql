-- Each published regional wage against that region's offers.
WITH means AS (
    SELECT region, avg(salary_offer) AS avg_offer, count(salary_offer) AS offers
    FROM job_listings
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT region, value AS avg_wage, avg_offer, offers, avg_offer - value AS pay_gap
FROM wages_by_region JOIN means USING (region)
WHERE isfinite(value)
