-- The national wage series in four figures.
SELECT count(*) AS records, min(value) AS min_wage, max(value) AS max_wage, avg(value) AS avg_wage
FROM wages_timeseries
WHERE isfinite(value)
