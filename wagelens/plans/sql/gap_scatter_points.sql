-- Offered against official pay per region and baseline.
WITH baseline AS (
    SELECT (
        SELECT value FROM wages_timeseries WHERE isfinite(value) ORDER BY region DESC, value DESC LIMIT 1
    ) AS avg_wage
),
means AS (
    SELECT region, avg(salary_offer) AS avg_offer, count(salary_offer) AS offers
    FROM job_listings
    WHERE region IS NOT NULL
    GROUP BY region
),
comparisons AS (
    SELECT 'national' AS baseline, region, (FROM baseline) AS avg_wage, avg_offer, offers FROM means
    UNION ALL
    SELECT 'regional', region, value, avg_offer, offers
    FROM wages_by_region JOIN means USING (region)
    WHERE isfinite(value)
)
SELECT baseline, region, avg_wage, avg_offer, avg_offer - avg_wage AS pay_gap, offers FROM comparisons
