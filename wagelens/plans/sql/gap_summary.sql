-- The mean and the extremes of the regions' gaps to the national wage.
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
gaps AS (
    SELECT
        region,
        avg_offer - avg_wage AS gap,
        round_even((avg_offer - avg_wage) * 100 / nullif(avg_wage, 0), 2) AS gap_pct
    FROM (SELECT *, (FROM baseline) AS avg_wage FROM means)
)
SELECT
    count(*) AS regions,
    avg(gap) AS mean_gap,
    avg(gap_pct) AS mean_gap_pct,
    max(gap) AS max_gap,
    first(region ORDER BY gap DESC, region) FILTER (gap IS NOT NULL) AS max_gap_region,
    min(gap) AS min_gap,
    first(region ORDER BY gap, region) FILTER (gap IS NOT NULL) AS min_gap_region
FROM gaps
