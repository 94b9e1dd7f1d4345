-- Rows per feed letter and requested year after replaying the valid loader requests.
SELECT r.feed, r.year, CAST(coalesce(n.rows, 0) AS BIGINT) AS rows FROM (
    SELECT DISTINCT left(feed, 1) AS feed, CAST(unnest(years) AS INTEGER) AS year FROM load_requests
    WHERE feed IN ('C', 'V', 'P', 'C reload', 'V reload', 'P reload') AND years IS NOT NULL
) r LEFT JOIN (
    SELECT 'C' AS feed, year, count(*) AS rows FROM crashes_all GROUP BY 2
    UNION ALL SELECT 'V', year, count(*) FROM vehicles_all GROUP BY 2
    UNION ALL SELECT 'P', year, count(*) FROM persons_all GROUP BY 2
) n ON n.feed = r.feed AND n.year = r.year
ORDER BY 1, 2
