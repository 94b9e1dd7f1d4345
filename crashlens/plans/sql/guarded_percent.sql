-- Per year, exact two-decimal share of person rows without an age; 0 when none.
SELECT year, CASE WHEN d > 0 THEN ((20000 * n + d) // (2 * d)) / 100.0 ELSE 0.0 END AS no_age_pct FROM (SELECT year, count(*) FILTER (WHERE age IS NULL) AS n, count(collision_id) AS d FROM persons GROUP BY 1)
