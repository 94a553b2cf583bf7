-- Route change against exactly the same calendar month one year earlier (continents merged).
-- needs: traffic_master
SELECT c.date, c.segment_label, c.origin_zone, c.destination, c.passengers, p.passengers AS passengers_last_year,
       CASE WHEN p.passengers IS NULL THEN NULL
            WHEN p.passengers = 0 THEN CASE WHEN c.passengers > 0 THEN 'inf'::DOUBLE WHEN c.passengers < 0 THEN '-inf'::DOUBLE END
            ELSE (c.passengers - p.passengers) / p.passengers * 100 END AS passengers_yoy_pct
FROM (SELECT date, segment_label, origin_zone, destination, sum(passengers) AS passengers
      FROM traffic_master WHERE year >= 2019 GROUP BY ALL) c
LEFT JOIN (SELECT date, segment_label, origin_zone, destination, sum(passengers) AS passengers
           FROM traffic_master WHERE year >= 2019 GROUP BY ALL) p
  ON p.segment_label = c.segment_label AND p.origin_zone = c.origin_zone AND p.destination = c.destination
 AND p.date = CAST(c.date - INTERVAL 12 MONTH AS DATE)
