-- The ten most frequent titles.
WITH groups AS (
    SELECT
        job_title,
        count(*) AS offers,
        round_even(avg(salary_offer), 0)::INT AS avg_salary,
        min(salary_offer) AS min_salary,
        max(salary_offer) AS max_salary
    FROM job_listings
    WHERE job_title IS NOT NULL
    GROUP BY job_title
)
SELECT row_number() OVER (ORDER BY offers DESC, job_title)::INT AS position, *
FROM groups
ORDER BY position
LIMIT 10
