-- The median growth over a year of the pay for the same jobs, beside that of the national wage.
WITH jobs AS (
    SELECT region, job_title, source, year(scraped_at) AS year, quarter(scraped_at) AS part, median(salary_offer) AS pay
    FROM job_listings
    WHERE region IS NOT NULL AND job_title IS NOT NULL AND source IS NOT NULL AND salary_offer BETWEEN 15000 AND 200000
    GROUP BY ALL
),
growth AS (
    SELECT now.region, now.year, now.part, count(*) AS jobs, count(past.pay) AS matched_jobs,
           median(now.pay / past.pay) AS offer_ratio
    FROM jobs now
    LEFT JOIN jobs past ON now.region = past.region AND now.job_title = past.job_title AND now.source = past.source
        AND now.part = past.part AND now.year = past.year + 1
    GROUP BY ALL
),
wages AS (SELECT region AS label, max(value) AS wage FROM wages_timeseries WHERE isfinite(value) GROUP BY region)
SELECT region, printf('%04dQ%d', year, part) AS quarter, jobs, matched_jobs, offer_ratio,
       now.wage / nullif(past.wage, 0) AS wage_ratio
FROM growth
LEFT JOIN wages now ON now.label = printf('%04dQ%d', year, part)
LEFT JOIN wages past ON past.label = printf('%04dQ%d', year - 1, part)
