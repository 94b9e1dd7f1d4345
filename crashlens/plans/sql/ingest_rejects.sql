-- Raw rows dropped or altered by loading, per feed and reason.
SELECT feed, reason, count(*) AS rows FROM (
    SELECT feed, CASE WHEN d IS NULL THEN 'undated' WHEN year(d) NOT BETWEEN 2012 AND 2023 THEN 'out_of_range'
                      WHEN t IS NOT NULL AND t NOT IN (SELECT token FROM tokens) AND NOT t_ok THEN 'bad_time' END AS reason
    FROM (SELECT 'crashes' AS feed, crash_date AS c, crash_time AS t FROM crash_reports
          UNION ALL SELECT 'vehicles', crash_date, crash_time FROM vehicle_reports
          UNION ALL SELECT 'persons', crash_date, crash_time FROM person_reports) raw,
    LATERAL (SELECT CASE WHEN regexp_full_match(c, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(c, '%m/%d/%Y')::DATE
                         WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(c, 1, 10), '%Y-%m-%d')::DATE END AS d,
                    coalesce(regexp_full_match(t, '\d{1,2}:\d{2}') AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) <= 23
                             AND TRY_CAST(split_part(t, ':', 2) AS INTEGER) <= 59, false) AS t_ok)
) WHERE reason IS NOT NULL GROUP BY 1, 2
