-- Each region's lead as a mix effect and a pay effect.
WITH levels AS (
    SELECT *, avg(salary_offer) OVER (PARTITION BY job_title) AS level, avg(salary_offer) OVER () AS overall
    FROM job_listings
    WHERE region IS NOT NULL AND job_title IS NOT NULL AND salary_offer IS NOT NULL
)
SELECT
    region,
    count(*) AS offers,
    avg(salary_offer) AS avg_offer,
    favg(level) AS expected_offer,
    expected_offer - max(overall) AS mix_effect,
    avg_offer - expected_offer AS pay_effect
FROM levels
GROUP BY region
