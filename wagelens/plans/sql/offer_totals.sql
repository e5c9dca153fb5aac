-- The number of offers and of portals.
SELECT count(*) AS offers, count(DISTINCT source) AS sources FROM job_listings
