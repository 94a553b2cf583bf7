-- Alert reason of each monitor row with its inputs.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers_yoy_pct, rolling_gap_pct, alert_reason FROM destination_monitor
