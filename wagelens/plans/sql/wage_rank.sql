-- Every official wage with its rank and its distance from the mean.
SELECT
    region,
    value AS avg_wage,
    rank() OVER (ORDER BY value DESC) AS rank,
    value - avg(value) OVER () AS diff_from_avg
FROM wages_by_region
WHERE isfinite(value)
