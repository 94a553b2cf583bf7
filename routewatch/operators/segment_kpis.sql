-- Dashboard tiles of every segment and of all together, each at its own latest month.
-- needs: monthly_indicators, destination_monitor, latest_alerts
SELECT s.segment, s.latest_month, CAST(trunc(sum(m.passengers)) AS BIGINT) AS passengers,
       CAST(trunc(sum(m.direct_flights)) AS BIGINT) AS direct_flights,
       (SELECT count(DISTINCT d.destination) FROM destination_monitor d
        WHERE d.date = s.latest_month AND s.segment IN (d.segment_label, 'Tous')) AS destinations,
       (SELECT count(*) FROM latest_alerts a WHERE s.segment IN (a.segment_label, 'Tous')) AS alerts
FROM (SELECT segment, max(date) AS latest_month
      FROM (SELECT date, unnest([segment_label, 'Tous']) AS segment FROM monthly_indicators) GROUP BY segment) s
JOIN monthly_indicators m ON m.date = s.latest_month AND s.segment IN (m.segment_label, 'Tous')
GROUP BY s.segment, s.latest_month
