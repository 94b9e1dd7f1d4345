-- The 25 0.005-degree cells with the most crashes, cells computed exactly from the text.
SELECT CAST(floor(CAST(lat_text AS DECIMAL(20, 10)) * 200) AS BIGINT) AS cell_y,
       CAST(floor(CAST(lon_text AS DECIMAL(20, 10)) * 200) AS BIGINT) AS cell_x,
       count(*) AS crashes, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured
FROM crashes
WHERE latitude <> 0 AND longitude <> 0 AND latitude BETWEEN 40.45 AND 41.0 AND longitude BETWEEN -74.3 AND -73.65
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 25
