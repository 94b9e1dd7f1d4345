-- Year and month of every typed crash date.
SELECT collision_id, CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month FROM crashes
