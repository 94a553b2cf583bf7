-- Every monitor row of the greatest month.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers, direct_flights, alert_level, alert_reason FROM destination_monitor
WHERE date = (SELECT max(date) FROM destination_monitor)
