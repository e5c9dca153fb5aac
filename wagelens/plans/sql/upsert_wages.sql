-- The regional wages after the newest accepted upload of each region.
WITH starting AS (
    SELECT region, max(try_cast(value::VARCHAR AS DECIMAL(10, 2))) AS avg_wage FROM wages_by_region GROUP BY region
),
accepted AS (
    SELECT DISTINCT region, try_cast(value::VARCHAR AS DECIMAL(10, 2)) AS avg_wage, upload_id, sent_at
    FROM wage_uploads
    WHERE region IS NOT NULL AND (value IS NULL OR isnan(value) OR avg_wage IS NOT NULL)
),
winners AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY region ORDER BY sent_at DESC, upload_id DESC) = 1)
SELECT
    region,
    if(upload_id IS NULL, starting.avg_wage, winners.avg_wage) AS avg_wage,
    CASE WHEN upload_id IS NULL THEN 'kept' WHEN starting.region IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    upload_id
FROM starting FULL JOIN winners USING (region)
