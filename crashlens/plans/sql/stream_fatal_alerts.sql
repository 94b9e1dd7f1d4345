-- One alert per collision at its first fatal row.
SELECT collision_id, min(landed_at) AS alerted_at, arg_min(k, landed_at) AS killed FROM (
    SELECT collision_id, landed_at,
           CASE WHEN regexp_full_match(number_of_persons_killed, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_killed, '^([+-]?\d+)', 1) AS INTEGER) END AS k
    FROM crash_reports) WHERE k > 0 GROUP BY 1
