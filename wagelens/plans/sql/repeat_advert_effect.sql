-- Each region's salaries over sightings and over distinct adverts.
WITH paid AS (FROM job_listings WHERE region IS NOT NULL AND salary_offer IS NOT NULL),
by_offer AS (
    SELECT region, count(*) AS offers, avg(salary_offer) AS avg_offer, median(salary_offer) AS median_offer
    FROM paid
    GROUP BY region
),
by_advert AS (
    SELECT
        region,
        count(*) AS adverts,
        max(sightings) AS max_sightings,
        avg(salary_offer) AS avg_advert,
        median(salary_offer) AS median_advert
    FROM (SELECT region, source, job_title, salary_offer, count(*) AS sightings FROM paid GROUP BY ALL)
    GROUP BY region
)
SELECT region, offers, adverts, max_sightings, avg_offer, median_offer, avg_advert, median_advert
FROM by_offer JOIN by_advert USING (region)
