-- Crashes and injured per ordered pair of first and second factors.
SELECT contr_f_vhc_1 AS factor_1, contr_f_vhc_2 AS factor_2, count(*) AS crashes, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured
FROM crashes WHERE contr_f_vhc_1 IS NOT NULL AND contr_f_vhc_2 IS NOT NULL GROUP BY 1, 2
