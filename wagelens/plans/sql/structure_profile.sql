-- The size of the wage structure.
SELECT count(*) AS records, count(DISTINCT region) AS regions FROM wage_structure
