-- Monitor rows per month, segment, level and reason.
-- needs: destination_monitor
SELECT date, segment_label, alert_level, alert_reason, count(*) AS routes FROM destination_monitor GROUP BY ALL
