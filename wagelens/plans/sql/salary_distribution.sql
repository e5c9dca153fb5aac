-- All salaries in six figures.
SELECT
    count(*) AS offers,
    round_even(avg(salary_offer), 0)::INT AS avg_salary,
    min(salary_offer) AS min_salary,
    max(salary_offer) AS max_salary,
    round_even(median(salary_offer), 0)::INT AS median_salary,
    round_even(stddev_samp(salary_offer), 0)::INT AS stddev_salary
FROM job_listings
