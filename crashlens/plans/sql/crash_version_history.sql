-- Every version of each crash record and when it was current.
, rows_of AS (SELECT *, row(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM crash_reports),
steps AS (
    SELECT *, lag(content) OVER o IS NULL OR lag(content) OVER o IS DISTINCT FROM content AS new
    FROM rows_of WINDOW o AS (PARTITION BY collision_id ORDER BY landed_at)
)
SELECT collision_id, CAST(row_number() OVER o AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER o AS valid_to,
       crash_date, crash_time, borough, zip_code, latitude,
       longitude, on_street_name, cross_street_name, off_street_name, number_of_persons_injured,
       number_of_persons_killed, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4,
       vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4
FROM steps WHERE new WINDOW o AS (PARTITION BY collision_id ORDER BY landed_at)
