-- Signed one-decimal change and reason of each latest alert.
-- needs: latest_alerts
SELECT segment_label, origin_zone, destination, destination_continent, CASE WHEN passengers_yoy_pct IS NULL THEN '+nan' ELSE printf('%+.1f', passengers_yoy_pct) END || '% | ' || alert_reason AS annotation
FROM latest_alerts
