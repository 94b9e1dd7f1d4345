-- Per year, exact two-decimal share of crash rows without a borough.
SELECT year, CASE WHEN d > 0 THEN ((20000 * n + d) // (2 * d)) / 100.0 END AS no_borough_pct FROM (SELECT year, count(*) FILTER (WHERE borough IS NULL) AS n, count(collision_id) AS d FROM crashes GROUP BY 1)
