-- The most frequent borough in the ZIP code or map cell of each crash without one.
, latest AS (
    SELECT DISTINCT ON (collision_id) * FROM crash_reports ORDER BY collision_id, landed_at DESC
),
known AS (
    SELECT collision_id, CASE WHEN borough NOT IN (SELECT token FROM tokens) AND trim(borough) <> '' THEN borough END AS borough,
           CASE WHEN zip_code NOT IN (SELECT token FROM tokens) AND trim(zip_code) <> '' THEN zip_code END AS zip,
           TRY_CAST(latitude AS DECIMAL(20, 16)) AS lat, TRY_CAST(longitude AS DECIMAL(20, 16)) AS lon
    FROM latest
),
placed AS (
    SELECT collision_id, borough, zip, CASE WHEN lat BETWEEN 40.45 AND 41.0 AND lon BETWEEN -74.3 AND -73.65
           THEN floor(lat * 200) || '/' || floor(lon * 200) END AS cell
    FROM known
),
votes AS (
    SELECT 'zip' AS basis, zip AS place, borough, count(*) AS votes FROM placed WHERE borough IS NOT NULL AND zip IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'cell', cell, borough, count(*) FROM placed WHERE borough IS NOT NULL AND cell IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT *, votes / sum(votes) OVER (PARTITION BY basis, place) AS share FROM votes
    QUALIFY row_number() OVER (PARTITION BY basis, place ORDER BY votes DESC, borough) = 1
)
SELECT collision_id, coalesce(z.borough, c.borough) AS borough, coalesce(z.basis, c.basis, 'none') AS basis,
       coalesce(z.votes, c.votes) AS votes, coalesce(z.share, c.share) AS share
FROM placed p LEFT JOIN best z ON z.basis = 'zip' AND z.place = p.zip LEFT JOIN best c ON c.basis = 'cell' AND c.place = p.cell
WHERE p.borough IS NULL
