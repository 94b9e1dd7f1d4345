-- Distinct collision ids per crash year.
SELECT year, count(DISTINCT collision_id) AS collisions FROM crashes GROUP BY 1
