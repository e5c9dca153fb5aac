-- Each region's mean and median offer over the trailing 28 days.
SELECT DISTINCT
    region,
    day,
    count(*) OVER (PARTITION BY region, day) AS day_offers,
    count(*) OVER four_weeks AS offers,
    sum(salary_offer) OVER four_weeks / count(*) OVER four_weeks AS avg_offer,
    median(salary_offer) OVER four_weeks AS median_offer
FROM (SELECT *, scraped_at::DATE AS day FROM job_listings)
WHERE region IS NOT NULL AND salary_offer IS NOT NULL
WINDOW four_weeks AS (PARTITION BY region ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
