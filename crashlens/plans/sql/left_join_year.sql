-- Per-year crash rows left-joined with vehicle and person rows per year.
SELECT c.year, c.n AS crashes, v.n AS vehicles, p.n AS persons FROM (SELECT year, count(*) AS n FROM crashes GROUP BY 1) c LEFT JOIN (SELECT year, count(*) AS n FROM vehicles GROUP BY 1) v USING (year) LEFT JOIN (SELECT year, count(*) AS n FROM persons GROUP BY 1) p USING (year)
