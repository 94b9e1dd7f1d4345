-- Per year, rows with an id and with a borough.
SELECT year, count(collision_id) AS ids, count(borough) AS boroughs FROM crashes GROUP BY 1
