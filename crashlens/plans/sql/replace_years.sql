-- Typed crash rows per year after loading 2016 and 2017.
SELECT y.year, coalesce(c.n, 0) AS rows FROM (SELECT unnest([2016, 2017]) AS year) y LEFT JOIN (SELECT year, count(*) AS n FROM crashes GROUP BY 1) c USING (year)
