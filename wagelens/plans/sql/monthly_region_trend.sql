-- Each known region's mean offer per month, with growth and rank.
WITH months AS (
    SELECT
        region,
        date_trunc('month', scraped_at)::DATE AS month_start,
        count(*) AS offers,
        round_even(avg(salary_offer), 0)::INT AS avg_salary
    FROM job_listings
    WHERE region <> 'Neznamy' AND salary_offer IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.avg_salary / nullif(last_month.avg_salary, 0) AS month_ratio,
    this.avg_salary / nullif(last_year.avg_salary, 0) AS year_ratio,
    rank() OVER (PARTITION BY this.month_start ORDER BY this.avg_salary DESC) AS rank
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.region = this.region AND last_month.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.region = this.region AND last_year.month_start = this.month_start - INTERVAL 12 MONTH
