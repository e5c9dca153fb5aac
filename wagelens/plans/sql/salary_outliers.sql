-- Salaries more than three interquartile ranges outside their title's quartiles.
WITH quartiles AS (
    SELECT job_title, quantile_cont(salary_offer, 0.25) AS q1, quantile_cont(salary_offer, 0.75) AS q3
    FROM job_listings
    GROUP BY job_title
    HAVING count(salary_offer) >= 20
)
SELECT job_title, salary_offer, count(*) AS offers, q1, q3, if(salary_offer < q1, 'low', 'high') AS direction
FROM job_listings JOIN quartiles USING (job_title)
WHERE salary_offer < q1 - 3 * (q3 - q1) OR salary_offer > q3 + 3 * (q3 - q1)
GROUP BY ALL
