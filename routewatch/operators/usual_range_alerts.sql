-- Busy route-months whose yearly change lies outside the 5 % to 95 % range of the route's earlier changes.
-- needs: traffic_master
SELECT date, segment_label, origin_zone, destination, passengers, change_pct,
       ranked[(len(ranked) * 5 + 99) // 100] AS low_pct, ranked[(len(ranked) * 95 + 99) // 100] AS high_pct
FROM (SELECT *, list_sort(list(change_pct) FILTER (change_pct IS NOT NULL) OVER (
          PARTITION BY segment_label, origin_zone, destination ORDER BY date
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS ranked
      FROM (SELECT m.*, CASE WHEN l.passengers = 0 THEN CASE WHEN m.passengers > 0 THEN 'inf'::DOUBLE
                                                            WHEN m.passengers < 0 THEN '-inf'::DOUBLE END
                             ELSE (m.passengers - l.passengers) / l.passengers * 100 END AS change_pct
            FROM (SELECT CAST(date AS DATE) AS date, segment_label, origin_zone, destination, sum(passengers) AS passengers
                  FROM traffic_master GROUP BY ALL) m
            LEFT JOIN (SELECT CAST(date + INTERVAL 1 YEAR AS DATE) AS date, segment_label, origin_zone, destination,
                              sum(passengers) AS passengers FROM traffic_master GROUP BY ALL) l
            USING (date, segment_label, origin_zone, destination)))
WHERE passengers >= 20000 AND len(ranked) >= 24
  AND (change_pct < ranked[(len(ranked) * 5 + 99) // 100] OR change_pct > ranked[(len(ranked) * 95 + 99) // 100])
