-- The five known regions with the highest mean salary.
WITH groups AS (
    SELECT
        region,
        count(*) AS offers,
        round_even(avg(salary_offer), 0)::INT AS avg_salary,
        min(salary_offer) AS min_salary,
        max(salary_offer) AS max_salary
    FROM job_listings
    WHERE region <> 'Neznamy'
    GROUP BY region
)
SELECT row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, region)::INT AS position, *
FROM groups
ORDER BY position
LIMIT 5
