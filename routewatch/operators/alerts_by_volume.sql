-- Latest alerts, busiest first, then signed change with NULL last.
-- needs: latest_alerts
SELECT row_number() OVER (ORDER BY passengers DESC, passengers_yoy_pct DESC NULLS LAST, segment_label, origin_zone, destination, destination_continent) AS position,
       segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct FROM latest_alerts
