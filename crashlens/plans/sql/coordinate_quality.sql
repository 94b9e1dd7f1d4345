-- Per year: missing, zero, out-of-area and valid coordinates.
SELECT year, count(*) AS rows,
    count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
    count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude = 0 OR longitude = 0)) AS zero,
    count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
                     AND (latitude NOT BETWEEN 40.45 AND 41.0 OR longitude NOT BETWEEN -74.3 AND -73.65)) AS outside,
    count(*) FILTER (WHERE latitude BETWEEN 40.45 AND 41.0 AND longitude BETWEEN -74.3 AND -73.65
                     AND latitude <> 0 AND longitude <> 0) AS valid
FROM crashes GROUP BY year
