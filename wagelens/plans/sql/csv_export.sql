-- The offers, which an export must give back unchanged.
SELECT region, salary_offer, job_title, source, page, scraped_at FROM job_listings
