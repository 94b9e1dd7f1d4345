-- Injury-crash rate per first contributing factor and its ratio to the overall rate.
SELECT factor, crashes, injury_crashes, injury_crashes / crashes AS injury_rate,
       (injury_crashes / crashes) / (sum(injury_crashes) OVER () / sum(crashes) OVER ()) AS lift
FROM (SELECT contr_f_vhc_1 AS factor, count(*) AS crashes, count(*) FILTER (WHERE injured > 0) AS injury_crashes
      FROM crashes WHERE contr_f_vhc_1 IS NOT NULL AND injured IS NOT NULL GROUP BY 1)
