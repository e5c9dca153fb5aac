-- Each portal's percentage of all offers.
SELECT
    source,
    count(*) AS offers,
    round_even(avg(salary_offer), 0)::INT AS avg_salary,
    min(salary_offer) AS min_salary,
    max(salary_offer) AS max_salary,
    round(count(*) * 1000 / sum(count(*)) OVER ()) / 10 AS percentage
FROM job_listings
GROUP BY source
