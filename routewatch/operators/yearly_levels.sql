-- Per route series and month from its twelfth on: passengers of that month and the eleven before, missing months as 0.
-- needs: traffic_master
SELECT origin_zone, destination, segment_label, CAST(date AS DATE) AS date, level
FROM (SELECT g.*, sum(coalesce(m.passengers, 0)) OVER w AS level, count(*) OVER w AS n
      FROM (SELECT origin_zone, destination, segment_label,
                   unnest(generate_series(min(date), (SELECT max(date) FROM traffic_master), INTERVAL 1 MONTH)) AS date
            FROM traffic_master GROUP BY origin_zone, destination, segment_label) g
      LEFT JOIN (SELECT origin_zone, destination, segment_label, date, sum(passengers) AS passengers
                 FROM traffic_master GROUP BY ALL) m USING (origin_zone, destination, segment_label, date)
      WINDOW w AS (PARTITION BY origin_zone, destination, segment_label ORDER BY date ROWS 11 PRECEDING))
WHERE n = 12
