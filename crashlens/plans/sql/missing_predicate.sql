-- Per person year: no age, and sex missing or 'U'.
SELECT year, count(*) FILTER (WHERE age IS NULL) AS no_age, count(*) FILTER (WHERE sex IS NULL OR sex = 'U') AS no_sex FROM persons GROUP BY year
