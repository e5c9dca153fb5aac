-- Every offer with the serving table's verdict on it.
SELECT
    region,
    salary_offer,
    source,
    job_title,
    CASE
        WHEN region IS NULL THEN 'missing_region'
        WHEN salary_offer IS NULL THEN 'missing_salary'
        ELSE 'published'
    END AS verdict
FROM job_listings
