-- Incomplete, implausible and repeated offers per portal and month.
SELECT
    source,
    date_trunc('month', scraped_at)::DATE AS month_start,
    count(*) AS offers,
    count(*) FILTER (salary_offer IS NULL) AS missing_salary,
    count(*) FILTER (salary_offer < 15000 OR salary_offer > 200000) AS implausible_salary,
    count(*) FILTER (region IS NULL OR region = 'Neznamy') AS unknown_region,
    count(*) FILTER (region <> 'Neznamy' AND region NOT IN (SELECT region FROM region_names)) AS unlisted_region,
    count(job_title) AS with_title,
    count(*) - count(DISTINCT (region, salary_offer, job_title, page, scraped_at)) AS repeated_rows
FROM job_listings
GROUP BY source, month_start
