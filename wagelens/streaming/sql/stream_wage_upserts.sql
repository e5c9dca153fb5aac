-- Each region's newest accepted upload.
WITH accepted AS (
    SELECT DISTINCT region, try_cast(value::VARCHAR AS DECIMAL(10, 2)) AS avg_wage, upload_id, sent_at
    FROM wage_uploads
    WHERE region IS NOT NULL AND (value IS NULL OR isnan(value) OR avg_wage IS NOT NULL)
)
FROM accepted
QUALIFY row_number() OVER (PARTITION BY region ORDER BY sent_at DESC, upload_id DESC) = 1
