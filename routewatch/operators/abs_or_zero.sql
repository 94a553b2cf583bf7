-- Magnitudes of change and gap, NULL as 0.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, COALESCE(abs(passengers_yoy_pct), 0.0) AS abs_yoy, COALESCE(abs(rolling_gap_pct), 0.0) AS abs_gap
FROM destination_monitor
