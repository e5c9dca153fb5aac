-- Table sizes, top wages, the series and the structure as sections of one table.
WITH series AS (SELECT value FROM wages_timeseries WHERE isfinite(value)),
figures (section, position, label, value) AS (
    VALUES
        ('tables', 1, 'wage_structure', (SELECT count(*)::DOUBLE FROM wage_structure)),
        ('tables', 2, 'wages_by_region', (SELECT count(*) FROM wages_by_region)),
        ('tables', 3, 'wages_timeseries', (SELECT count(*) FROM wages_timeseries)),
        ('series', 1, 'records', (SELECT count(*) FROM series)),
        ('series', 2, 'min_wage', (SELECT min(value) FROM series)),
        ('series', 3, 'max_wage', (SELECT max(value) FROM series)),
        ('series', 4, 'avg_wage', (SELECT avg(value) FROM series)),
        ('structure', 1, 'records', (SELECT count(*) FROM wage_structure)),
        ('structure', 2, 'regions', (SELECT count(DISTINCT region) FROM wage_structure))
)
SELECT *, NULL::DOUBLE AS diff_from_avg FROM figures
UNION ALL
SELECT
    'top_wages',
    row_number() OVER (ORDER BY value DESC, region)::INT AS position,
    region,
    value,
    value - avg(value) OVER ()
FROM wages_by_region
WHERE isfinite(value)
QUALIFY position <= 10
