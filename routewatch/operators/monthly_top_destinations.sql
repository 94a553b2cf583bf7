-- The 15 busiest monitor rows of every month.
-- needs: destination_monitor
SELECT date, position, segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY passengers DESC, segment_label, origin_zone, destination,
                                   destination_continent) AS position FROM destination_monitor)
WHERE position <= 15
