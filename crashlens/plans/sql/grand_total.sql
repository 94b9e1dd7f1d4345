-- Crash rows per year and a total row.
SELECT year, count(*) AS crashes FROM crashes GROUP BY ROLLUP (year)
