-- Offer figures under every subset of region, portal and quarter.
SELECT
    grouping(region, source, quarter)::INT AS rolled_up,
    region,
    source,
    quarter,
    count(*) AS offers,
    count(DISTINCT job_title) AS titles,
    avg(salary_offer) AS avg_offer,
    median(salary_offer) AS median_offer
FROM (SELECT *, strftime(scraped_at, '%Y') || 'Q' || quarter(scraped_at) AS quarter FROM job_listings)
WHERE salary_offer IS NOT NULL
GROUP BY CUBE (region, source, quarter)
HAVING count(*) > 0
