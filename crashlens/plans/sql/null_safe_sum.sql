-- Per year, injured and killed with NULL as 0.
SELECT year, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured, CAST(sum(coalesce(killed, 0)) AS BIGINT) AS killed FROM crashes GROUP BY 1
