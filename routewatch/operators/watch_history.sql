-- Every watched route-month.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct, rolling_gap_pct, alert_reason FROM destination_monitor
WHERE alert_level = 'watch'
