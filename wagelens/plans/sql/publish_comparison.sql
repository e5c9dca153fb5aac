-- The national comparison in serving types, without the rows that do not fit them.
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
),
gaps AS (
    SELECT
        *,
        avg_offer - avg_wage AS gap,
        round_even((avg_offer - avg_wage) * 100 / nullif(avg_wage, 0), 2) AS gap_pct
    FROM regions
)
SELECT
    region,
    try_cast(avg_wage::VARCHAR AS DECIMAL(10, 2)) AS avg_wage,
    try_cast(avg_offer::VARCHAR AS DECIMAL(10, 2)) AS avg_offer,
    try_cast(median_offer::VARCHAR AS DECIMAL(10, 2)) AS median_offer,
    min_offer,
    max_offer,
    try_cast(offers AS INT) AS offers,
    try_cast(gap::VARCHAR AS DECIMAL(10, 2)) AS pay_gap,
    try_cast(gap_pct::VARCHAR AS DECIMAL(5, 2)) AS pay_gap_pct
FROM gaps
WHERE greatest(0, abs(avg_wage), abs(avg_offer), abs(median_offer), abs(gap)) < 99999999.995
    AND coalesce(abs(gap_pct), 0) < 1000
    AND offers < 2147483648
