-- Typed crash rows per year 2012-2023, zero-filled.
SELECT y.year, coalesce(c.n, 0) AS rows FROM (SELECT CAST(range AS INTEGER) AS year FROM range(2012, 2024)) y LEFT JOIN (SELECT year, count(*) AS n FROM crashes GROUP BY 1) c USING (year)
