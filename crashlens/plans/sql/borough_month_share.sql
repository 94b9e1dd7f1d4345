-- Each borough's share of the month's crashes with a known borough.
SELECT year, month, borough, n AS crashes, n / sum(n) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, CAST(month(crash_date) AS INTEGER) AS month, borough, count(*) AS n
      FROM crashes WHERE borough IS NOT NULL GROUP BY 1, 2, 3)
