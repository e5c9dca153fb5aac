-- Two portals' pay for the same title, region and month.
WITH cells AS (
    SELECT
        region,
        job_title,
        date_trunc('month', scraped_at) AS month,
        source,
        count(*) AS offers,
        avg(salary_offer) AS mean
    FROM job_listings
    WHERE salary_offer IS NOT NULL
    GROUP BY ALL
)
SELECT
    region,
    a.source AS source_a,
    b.source AS source_b,
    count(*) AS shared_cells,
    sum(a.offers)::BIGINT AS offers_a,
    sum(b.offers)::BIGINT AS offers_b,
    avg(a.mean) AS avg_a,
    avg(b.mean) AS avg_b,
    avg_a / nullif(avg_b, 0) AS pay_ratio
FROM cells AS a JOIN cells AS b USING (region, job_title, month)
WHERE a.source < b.source
GROUP BY region, a.source, b.source
