-- Per year, rows without a borough and without a first factor.
SELECT year, count(*) FILTER (WHERE borough IS NULL) AS no_borough, count(*) FILTER (WHERE contr_f_vhc_1 IS NULL) AS no_factor FROM crashes GROUP BY 1
