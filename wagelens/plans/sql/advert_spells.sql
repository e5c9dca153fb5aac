-- The stretches in which each advert was seen at least every 14 days.
WITH days AS (
    SELECT source, region, job_title, salary_offer, scraped_at::DATE AS day, count(*) AS sightings
    FROM job_listings
    WHERE source IS NOT NULL AND region IS NOT NULL AND job_title IS NOT NULL AND salary_offer IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *, coalesce(day - lag(day) OVER advert > 14, true) AS fresh
    FROM days
    WINDOW advert AS (PARTITION BY source, region, job_title, salary_offer ORDER BY day)
),
spells AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY source, region, job_title, salary_offer ORDER BY day)::INT AS spell_no
    FROM starts
)
SELECT
    source,
    region,
    job_title,
    salary_offer,
    spell_no,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS days_seen,
    sum(sightings)::BIGINT AS sightings
FROM spells
GROUP BY ALL
