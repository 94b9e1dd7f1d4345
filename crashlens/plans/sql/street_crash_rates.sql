-- Crashes per million vehicle-kilometres of each normalized street and year with a volume.
, latest AS (
    SELECT DISTINCT ON (collision_id) * FROM crashes_unfiltered ORDER BY collision_id, landed_at DESC
),
named AS (
    SELECT 'crash' AS kind, on_street_name AS name, year, 1 AS amount FROM latest WHERE year BETWEEN 2012 AND 2023
    UNION ALL
    SELECT 'volume', street_name, year, thousand_vehicle_km FROM street_volumes WHERE year BETWEEN 2012 AND 2023 AND thousand_vehicle_km > 0
),
streets AS (
    SELECT kind, year, amount,
           upper(trim(regexp_replace(regexp_replace(nfc_normalize(name), '\p{Pd}', '-', 'g'), '\s+', ' ', 'g'))) AS street
    FROM named WHERE name NOT IN (SELECT token FROM tokens)
)
SELECT street, year, count(*) FILTER (kind = 'crash') AS crashes,
       CAST(sum(amount) FILTER (kind = 'volume') AS BIGINT) AS thousand_vehicle_km,
       count(*) FILTER (kind = 'crash') * 1000 / sum(amount) FILTER (kind = 'volume') AS crashes_per_million_km
FROM streets WHERE street <> '' GROUP BY street, year HAVING count(*) FILTER (kind = 'volume') > 0
