-- Final watch list of the stream: the latest alerts over all records.
-- needs: latest_alerts
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct,
       rolling_gap_pct, alert_reason FROM latest_alerts
