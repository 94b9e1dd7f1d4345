-- Typed crash rows per year and borough.
SELECT year, borough, count(*) AS count FROM crashes GROUP BY 1, 2
