-- Each region's offers against the latest national wage.
WITH baseline AS (
    SELECT (
        SELECT value FROM wages_timeseries WHERE isfinite(value) ORDER BY region DESC, value DESC LIMIT 1
    ) AS avg_wage
),
regions AS (
    SELECT
        region,
        avg(salary_offer) AS avg_offer,
        median(salary_offer) AS median_offer,
        min(salary_offer) AS min_offer,
        max(salary_offer) AS max_offer,
        count(salary_offer) AS offers,
        (FROM baseline) AS avg_wage
    FROM job_listings
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT
    *,
    avg_offer - avg_wage AS pay_gap,
    round_even((avg_offer - avg_wage) * 100 / nullif(avg_wage, 0), 2) AS pay_gap_pct
FROM regions
