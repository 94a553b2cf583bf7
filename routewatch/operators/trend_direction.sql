-- Rise or fall of each latest alert.
-- needs: latest_alerts
SELECT segment_label, origin_zone, destination, destination_continent, CASE WHEN passengers_yoy_pct < 0 THEN 'down' ELSE 'up' END AS direction FROM latest_alerts
