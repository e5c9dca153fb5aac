-- The headline figures of the national and the regional comparison.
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
),
gaps AS (SELECT *, avg_offer - avg_wage AS gap FROM comparisons)
SELECT
    baseline,
    count(region) AS regions,
    coalesce(sum(offers), 0)::BIGINT AS total_offers,
    trunc(avg(avg_wage))::BIGINT AS mean_wage,
    trunc(avg(gap))::BIGINT AS mean_gap,
    trunc(min(avg_wage))::BIGINT AS min_wage,
    first(region ORDER BY avg_wage, gap DESC NULLS LAST, region) FILTER (avg_wage IS NOT NULL) AS min_wage_region,
    trunc(max(avg_wage))::BIGINT AS max_wage,
    first(region ORDER BY avg_wage DESC, gap DESC NULLS LAST, region) FILTER (avg_wage IS NOT NULL) AS max_wage_region
FROM (VALUES ('national'), ('regional')) AS names (baseline) LEFT JOIN gaps USING (baseline)
GROUP BY baseline
