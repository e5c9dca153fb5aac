-- The current national wage.
WITH baseline AS (
    SELECT (
        SELECT value FROM wages_timeseries WHERE isfinite(value) ORDER BY region DESC, value DESC LIMIT 1
    ) AS avg_wage
)
FROM baseline
