-- The rows of each loaded table, one absent table and the total.
WITH audit (table_name, present, row_count) AS (
    VALUES
        ('job_listings', true, (SELECT count(*) FROM job_listings)),
        ('wages_by_region', true, (SELECT count(*) FROM wages_by_region)),
        ('wages_timeseries', true, (SELECT count(*) FROM wages_timeseries)),
        ('wage_structure', true, (SELECT count(*) FROM wage_structure)),
        ('wages_by_sector', false, NULL)
)
FROM audit
UNION ALL
SELECT 'total', bool_and(present), sum(row_count)::BIGINT FROM audit
