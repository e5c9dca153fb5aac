-- A 95% interval around each region's gap, over distinct adverts.
WITH baseline AS (
    SELECT (
        SELECT value FROM wages_timeseries WHERE isfinite(value) ORDER BY region DESC, value DESC LIMIT 1
    ) AS avg_wage
),
regions AS (
    SELECT
        region,
        count(*) AS adverts,
        avg(salary_offer) - (FROM baseline) AS pay_gap,
        stddev_samp(salary_offer) / sqrt(count(*)) AS std_error
    FROM (SELECT DISTINCT region, source, job_title, salary_offer FROM job_listings)
    WHERE region IS NOT NULL AND salary_offer IS NOT NULL
    GROUP BY region
)
SELECT *, pay_gap - 1.96 * std_error AS gap_low, pay_gap + 1.96 * std_error AS gap_high FROM regions
