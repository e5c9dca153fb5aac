-- The published regional wages.
SELECT region, value AS avg_wage FROM wages_by_region WHERE isfinite(value)
