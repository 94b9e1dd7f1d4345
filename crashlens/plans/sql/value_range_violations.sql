-- Typed rows breaking plausibility rules, per table and rule.
SELECT * FROM (
    SELECT 'crashes' AS table_name, 'negative_count' AS rule, count(*) FILTER (WHERE injured < 0 OR killed < 0) AS rows FROM crashes
    UNION ALL
    SELECT 'crashes', 'coordinates', count(*) FILTER (WHERE latitude = 0 OR latitude < 40.45 OR latitude > 41.0
                                                      OR longitude = 0 OR longitude < -74.3 OR longitude > -73.65) FROM crashes
    UNION ALL
    SELECT 'vehicles', 'model_year', count(*) FILTER (WHERE vhc_year < 1900 OR vhc_year > year + 1) FROM vehicles
    UNION ALL
    SELECT 'vehicles', 'state_code', count(*) FILTER (WHERE NOT regexp_full_match(state_reg, '[A-Z]{2}')) FROM vehicles
    UNION ALL
    SELECT 'persons', 'age_range', count(*) FILTER (WHERE age < 0 OR age > 110) FROM persons
) WHERE rows > 0
