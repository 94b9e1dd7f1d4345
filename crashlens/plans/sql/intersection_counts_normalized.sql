-- Distinct crashes per unordered pair of normalized street names.
SELECT least(a.norm, b.norm) AS street_a, greatest(a.norm, b.norm) AS street_b, count(DISTINCT r.collision_id) AS crashes
FROM crash_reports r JOIN norm_names a ON a.raw_name = r.on_street_name JOIN norm_names b ON b.raw_name = r.cross_street_name
WHERE a.norm IS NOT NULL AND b.norm IS NOT NULL AND a.norm <> b.norm GROUP BY 1, 2
