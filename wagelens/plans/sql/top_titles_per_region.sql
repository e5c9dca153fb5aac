-- Each known region's ten most frequent titles.
WITH local AS (
    SELECT region, job_title, count(*) AS offers, round_even(avg(salary_offer), 0)::INT AS avg_salary
    FROM job_listings
    WHERE region <> 'Neznamy'
    GROUP BY region, job_title
),
nationwide AS (
    SELECT job_title, round_even(avg(salary_offer), 0)::INT AS national_avg_salary FROM job_listings GROUP BY job_title
)
SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY offers DESC, job_title)::INT AS position,
    * EXCLUDE region
FROM local JOIN nationwide USING (job_title)
QUALIFY position <= 10
