-- Daily crashes over the whole span with a trailing 28-day total.
SELECT day, crashes, CAST(sum(crashes) OVER (ORDER BY day RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_28
FROM (SELECT CAST(d.day AS DATE) AS day, coalesce(c.n, 0) AS crashes
      FROM (SELECT unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY)) AS day FROM crashes) d
      LEFT JOIN (SELECT crash_date, count(*) AS n FROM crashes GROUP BY 1) c ON c.crash_date = CAST(d.day AS DATE))
