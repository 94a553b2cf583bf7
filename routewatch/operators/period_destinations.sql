-- Exact distinct destinations of every span of whole years, per segment and for all together.
-- needs: traffic_master
SELECT CAST(f.y AS INTEGER) AS first_year, CAST(l.y AS INTEGER) AS last_year, m.segment, count(DISTINCT m.destination) AS destinations
FROM (SELECT DISTINCT year, destination, unnest([segment_label, 'Tous']) AS segment FROM traffic_master) m,
     (SELECT unnest(range(min(year), max(year) + 1)) AS y FROM traffic_master) f,
     (SELECT unnest(range(min(year), max(year) + 1)) AS y FROM traffic_master) l
WHERE m.year BETWEEN f.y AND l.y
GROUP BY f.y, l.y, m.segment
