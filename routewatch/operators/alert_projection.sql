-- The ten columns of the watch table.
-- needs: latest_alerts
SELECT date, origin_zone, destination, destination_continent, segment_label, passengers, direct_flights,
       passengers_yoy_pct, rolling_gap_pct, alert_reason FROM latest_alerts
