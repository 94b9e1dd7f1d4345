-- The five most frequent first contributing factors per year; ties share a rank.
SELECT year, factor, crashes, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT year, contr_f_vhc_1 AS factor, count(*) AS crashes,
           rank() OVER (PARTITION BY year ORDER BY count(*) DESC) AS rnk
    FROM crashes WHERE contr_f_vhc_1 IS NOT NULL GROUP BY year, contr_f_vhc_1)
WHERE rnk <= 5
