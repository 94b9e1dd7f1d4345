-- The three streets with the most crashes in each borough.
SELECT borough, CAST(rnk AS INTEGER) AS rank, street, crashes FROM (
    SELECT c.borough, n.norm AS street, count(*) AS crashes,
           row_number() OVER (PARTITION BY c.borough ORDER BY count(*) DESC, n.norm) AS rnk
    FROM crashes c JOIN norm_names n ON n.raw_name = c.on_street_name
    WHERE c.borough IS NOT NULL AND n.norm IS NOT NULL GROUP BY 1, 2)
WHERE rnk <= 3
