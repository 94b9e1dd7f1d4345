-- Crashes, casualties, injury crashes and fatal crashes per year and borough.
SELECT year, borough, count(*) AS crashes, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured,
       CAST(sum(coalesce(killed, 0)) AS BIGINT) AS killed,
       count(*) FILTER (WHERE injured > 0) AS injury_crashes, count(*) FILTER (WHERE killed > 0) AS fatal_crashes
FROM crashes GROUP BY year, borough
