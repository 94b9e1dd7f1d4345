-- Crashes per category of the first vehicle's type.
SELECT CASE WHEN lower(vhc_1_code) = 'passenger vehicle' THEN 'Passenger Vehicle'
            WHEN lower(vhc_1_code) = 'station wagon/sport utility vehicle' THEN 'SUV/Station Wagon'
            ELSE 'Other' END AS vehicle_category, count(*) AS amount
FROM crashes WHERE vhc_1_code IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
