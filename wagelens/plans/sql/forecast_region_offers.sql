-- Each known region's linear trend, three months ahead.
WITH points AS (
    SELECT
        region,
        date_trunc('month', scraped_at)::DATE AS month,
        datediff('month', DATE '2024-01-01', month) AS number,
        avg(salary_offer) AS mean
    FROM job_listings
    WHERE region <> 'Neznamy' AND salary_offer BETWEEN 15000 AND 200000
    GROUP BY ALL
),
lines AS (
    SELECT region, count(*) AS months, regr_slope(mean, number) AS slope, regr_intercept(mean, number) AS intercept
    FROM points
    GROUP BY region
    HAVING months >= 6
),
ahead AS (SELECT *, ((SELECT max(month) FROM points) + to_months(unnest([1, 2, 3])))::DATE AS month_start FROM lines)
SELECT
    region,
    month_start,
    months,
    slope AS monthly_slope,
    intercept + slope * datediff('month', DATE '2024-01-01', month_start) AS forecast_offer
FROM ahead
