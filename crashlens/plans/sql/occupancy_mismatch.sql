-- Current vehicles whose stated occupant count differs from their linked persons.
SELECT v.unique_id, v.collision_id, v.stated AS stated_occupants, coalesce(p.n, 0) AS linked_persons
FROM (SELECT DISTINCT unique_id, collision_id,
             CASE WHEN regexp_full_match(vehicle_occupants, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(vehicle_occupants, '^([+-]?\d+)', 1) AS INTEGER) END AS stated
      FROM vehicle_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)) v
LEFT JOIN (SELECT vehicle_id, count(DISTINCT unique_id) AS n FROM person_reports WHERE vehicle_id IS NOT NULL GROUP BY 1) p
  ON p.vehicle_id = v.unique_id
WHERE v.stated IS NOT NULL AND v.stated <> coalesce(p.n, 0)
