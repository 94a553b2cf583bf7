-- The 10 busiest alerts with route label, direction and annotation, by volume ascending.
-- needs: latest_alerts
SELECT row_number() OVER (ORDER BY passengers, segment_label, origin_zone, destination, destination_continent) AS position, origin_zone || ' -> ' || destination AS route,
       passengers, passengers_yoy_pct, CASE WHEN passengers_yoy_pct < 0 THEN 'down' ELSE 'up' END AS direction,
       CASE WHEN passengers_yoy_pct IS NULL THEN '+nan' ELSE printf('%+.1f', passengers_yoy_pct) END || '% | ' || alert_reason AS annotation
FROM (SELECT *, row_number() OVER (ORDER BY passengers DESC, passengers_yoy_pct DESC NULLS LAST, segment_label, origin_zone, destination, destination_continent) AS rank_by_volume
      FROM latest_alerts)
WHERE rank_by_volume <= 10
