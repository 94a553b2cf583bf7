-- Latest alerts, largest absolute change first.
-- needs: latest_alerts
SELECT row_number() OVER (ORDER BY COALESCE(abs(passengers_yoy_pct), 0.0) DESC, passengers DESC, segment_label, origin_zone, destination, destination_continent) AS position,
       segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct, alert_reason FROM latest_alerts
