-- Each advertised salary among the official wages of its region.
WITH salaries AS (
    SELECT region, salary_offer, count(*) AS offers
    FROM job_listings
    WHERE region IS NOT NULL AND salary_offer IS NOT NULL
    GROUP BY ALL
)
SELECT
    region,
    salary_offer,
    offers,
    count(*) FILTER (value <= salary_offer) AS wages_at_or_below,
    wages_at_or_below / nullif(count(value), 0) AS official_share,
    min(value) FILTER (value > salary_offer) AS next_wage
FROM salaries LEFT JOIN (FROM wage_structure WHERE isfinite(value)) USING (region)
GROUP BY region, salary_offer, offers
