-- Each region's uploaded wage as periods of validity.
WITH accepted AS (
    SELECT DISTINCT region, try_cast(value::VARCHAR AS DECIMAL(10, 2)) AS avg_wage, upload_id, sent_at
    FROM wage_uploads
    WHERE region IS NOT NULL AND (value IS NULL OR isnan(value) OR avg_wage IS NOT NULL)
),
moments AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY region, sent_at ORDER BY upload_id DESC) = 1),
changes AS (
    FROM moments
    WINDOW in_time AS (PARTITION BY region ORDER BY sent_at)
    QUALIFY row_number() OVER in_time = 1 OR avg_wage IS DISTINCT FROM lag(avg_wage) OVER in_time
)
SELECT
    region,
    row_number() OVER in_time AS version,
    avg_wage,
    sent_at AS valid_from,
    lead(sent_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY region ORDER BY sent_at)
