-- Loaded rows per year 2012-2023 for the three feeds, zero-filled.
SELECT y.year, coalesce(c.n, 0) AS "Crashes", coalesce(v.n, 0) AS "Vehicles", coalesce(p.n, 0) AS "Person"
FROM (SELECT CAST(range AS INTEGER) AS year FROM range(2012, 2024)) y
LEFT JOIN (SELECT year, count(*) AS n FROM crashes GROUP BY year) c ON y.year = c.year
LEFT JOIN (SELECT year, count(*) AS n FROM vehicles GROUP BY year) v ON y.year = v.year
LEFT JOIN (SELECT year, count(*) AS n FROM persons GROUP BY year) p ON y.year = p.year
