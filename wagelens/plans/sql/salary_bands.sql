-- Each region's histogram of plausible salaries.
WITH plausible AS (FROM job_listings WHERE region IS NOT NULL AND salary_offer BETWEEN 15000 AND 200000),
bands AS (
    SELECT region, unnest(range(15000, 200000, 5000))::INT AS band_start FROM (SELECT DISTINCT region FROM plausible)
),
counts AS (
    SELECT region, least(salary_offer // 5000 * 5000, 195000) AS band_start, count(*) AS filled
    FROM plausible
    GROUP BY ALL
)
SELECT
    region,
    band_start,
    coalesce(filled, 0) AS offers,
    sum(offers) OVER (PARTITION BY region ORDER BY band_start)
        / sum(offers) OVER (PARTITION BY region) AS cumulative_share
FROM bands LEFT JOIN counts USING (region, band_start)
