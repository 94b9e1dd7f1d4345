-- Yearly crash rows of the ten busiest unordered pairs of normalized street names.
SELECT y.street_a, y.street_b, y.year, y.crashes
FROM (SELECT least(a.norm, b.norm) AS street_a, greatest(a.norm, b.norm) AS street_b, c.year, count(*) AS crashes
      FROM crashes c JOIN norm_names a ON a.raw_name = c.on_street_name JOIN norm_names b ON b.raw_name = c.cross_street_name
      WHERE a.norm IS NOT NULL AND b.norm IS NOT NULL AND a.norm <> b.norm
      GROUP BY 1, 2, 3) y
JOIN (SELECT least(a.norm, b.norm) AS street_a, greatest(a.norm, b.norm) AS street_b
      FROM crashes c JOIN norm_names a ON a.raw_name = c.on_street_name JOIN norm_names b ON b.raw_name = c.cross_street_name
      WHERE a.norm IS NOT NULL AND b.norm IS NOT NULL AND a.norm <> b.norm
      GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 10) t
  ON t.street_a = y.street_a AND t.street_b = y.street_b
