-- Totals, portal shares, region rankings and top titles as sections of one table.
WITH members AS (
    SELECT 'total' AS section, NULL AS label, salary_offer FROM job_listings
    UNION ALL
    SELECT 'titled', NULL, salary_offer FROM job_listings WHERE job_title IS NOT NULL
    UNION ALL
    SELECT 'sources', source, salary_offer FROM job_listings
    UNION ALL
    SELECT unnest(['top_regions', 'best_paid', 'worst_paid']), region, salary_offer
    FROM job_listings
    WHERE region <> 'Neznamy'
    UNION ALL
    SELECT 'top_titles', job_title, salary_offer FROM job_listings WHERE job_title IS NOT NULL
),
groups AS (
    SELECT
        section,
        label,
        count(is_offer) AS offers,
        round_even(avg(salary_offer), 0)::INT AS avg_salary,
        min(salary_offer) AS min_salary,
        max(salary_offer) AS max_salary,
        round_even(median(salary_offer) FILTER (section = 'total'), 0)::INT AS median_salary,
        round_even(stddev_samp(salary_offer) FILTER (section = 'total'), 0)::INT AS stddev_salary
    FROM (SELECT *, true AS is_offer FROM members UNION ALL BY NAME SELECT unnest(['total', 'titled']) AS section)
    GROUP BY section, label
)
SELECT
    section,
    row_number() OVER (
        PARTITION BY section
        ORDER BY
            CASE section WHEN 'best_paid' THEN -avg_salary WHEN 'worst_paid' THEN avg_salary ELSE -offers END
                NULLS LAST,
            label NULLS LAST
    )::INT AS position,
    label,
    offers,
    round(offers * 1000 / nullif((SELECT count(*) FROM job_listings), 0)) / 10 AS percentage,
    * EXCLUDE (section, label, offers)
FROM groups
QUALIFY section = 'sources' OR position <= CASE WHEN section IN ('best_paid', 'worst_paid') THEN 5 ELSE 10 END
