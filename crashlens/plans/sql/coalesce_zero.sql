-- Injured per crash row with NULL as 0.
SELECT collision_id, coalesce(injured, 0) AS injured FROM crashes
