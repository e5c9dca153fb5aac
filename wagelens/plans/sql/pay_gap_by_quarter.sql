-- Each region's gap per quarter, against the latest official quarter up to then.
WITH quarters AS (
    SELECT
        region,
        strftime(scraped_at, '%Y') || 'Q' || quarter(scraped_at) AS quarter,
        count(*) AS offers,
        avg(salary_offer) AS avg_offer,
        median(salary_offer) AS median_offer
    FROM job_listings
    WHERE region IS NOT NULL AND salary_offer IS NOT NULL
    GROUP BY ALL
),
official AS (
    SELECT region AS wage_quarter, max(value) AS avg_wage
    FROM wages_timeseries
    WHERE isfinite(value) AND regexp_full_match(region, '[0-9]{4}Q[1-4]')
    GROUP BY region
)
SELECT *, avg_offer - avg_wage AS pay_gap
FROM quarters ASOF LEFT JOIN official ON quarter >= wage_quarter
