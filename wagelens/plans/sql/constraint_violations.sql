-- The rows that break each rule of the serving tables.
WITH table_rows AS (
    SELECT 'job_listings' AS table_name, region, salary_offer, NULL::DOUBLE AS value FROM job_listings
    UNION ALL SELECT 'wages_by_region', region, NULL, value FROM wages_by_region
    UNION ALL SELECT 'wage_uploads', region, NULL, value FROM wage_uploads
    UNION ALL SELECT 'wages_timeseries', region, NULL, value FROM wages_timeseries
    UNION ALL SELECT 'wage_structure', region, NULL, value FROM wage_structure
),
checked AS (SELECT *, count(*) OVER (PARTITION BY table_name, region) AS namesakes FROM table_rows),
rules AS (
    SELECT 'job_listings' AS table_name, unnest(['region_not_null', 'salary_offer_not_null']) AS rule
    UNION ALL SELECT 'wages_by_region', unnest(['region_not_null', 'region_unique', 'value_fits'])
    UNION ALL SELECT 'wage_uploads', unnest(['region_not_null', 'region_unique', 'value_fits'])
    UNION ALL SELECT unnest(['wages_timeseries', 'wage_structure']), 'value_fits'
)
SELECT
    table_name,
    rule,
    count(namesakes) AS checked_rows,
    count(namesakes) FILTER (
        CASE rule
            WHEN 'region_not_null' THEN region IS NULL
            WHEN 'salary_offer_not_null' THEN salary_offer IS NULL
            WHEN 'region_unique' THEN region IS NOT NULL AND namesakes > 1
            ELSE NOT isnan(value) AND try_cast(value::VARCHAR AS DECIMAL(10, 2)) IS NULL
        END
    ) AS violations
FROM rules LEFT JOIN checked USING (table_name)
GROUP BY table_name, rule
