-- The national and the regional gap of every region on either side.
WITH baseline AS (
    SELECT (
        SELECT value FROM wages_timeseries WHERE isfinite(value) ORDER BY region DESC, value DESC LIMIT 1
    ) AS avg_wage
),
offered AS (
    SELECT region, count(*) AS offers, avg(salary_offer) AS avg_offer
    FROM job_listings
    WHERE region IS NOT NULL AND salary_offer IS NOT NULL
    GROUP BY region
),
official AS (
    SELECT region, count(*) AS wage_rows, avg(value) AS regional_wage
    FROM wages_by_region
    WHERE region IS NOT NULL AND isfinite(value)
    GROUP BY region
)
SELECT
    region,
    CASE WHEN wage_rows IS NULL THEN 'offers_only' WHEN offers IS NULL THEN 'wages_only' ELSE 'both' END AS coverage,
    coalesce(offers, 0) AS offers,
    coalesce(wage_rows, 0) AS wage_rows,
    avg_offer,
    regional_wage,
    avg_offer - regional_wage AS regional_gap,
    avg_offer - (FROM baseline) AS national_gap
FROM offered FULL JOIN official USING (region)
