-- Alert level of each monitor row with its inputs.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct, rolling_gap_pct, alert_level FROM destination_monitor
