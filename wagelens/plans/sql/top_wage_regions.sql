-- The ten highest official wages.
SELECT
    row_number() OVER (ORDER BY value DESC, region)::INT AS position,
    region,
    value AS avg_wage,
    value - avg(value) OVER () AS diff_from_avg
FROM wages_by_region
WHERE isfinite(value)
QUALIFY position <= 10
