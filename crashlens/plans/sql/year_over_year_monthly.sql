-- Monthly crashes against the same month a year earlier.
SELECT a.year, a.month, a.n AS crashes, b.n AS prev_year_crashes,
       CASE WHEN b.n > 0 THEN sign(a.n - b.n) * ((20000 * abs(a.n - b.n) + b.n) // (2 * b.n)) / 100.0 END AS change_pct
FROM (SELECT year, CAST(month(crash_date) AS INTEGER) AS month, count(*) AS n FROM crashes GROUP BY 1, 2) a
LEFT JOIN (SELECT year, CAST(month(crash_date) AS INTEGER) AS month, count(*) AS n FROM crashes GROUP BY 1, 2) b
  ON b.year = a.year - 1 AND b.month = a.month
