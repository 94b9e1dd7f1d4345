-- Crash rows per borough, largest first.
SELECT borough, count(*) AS count FROM crashes GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
