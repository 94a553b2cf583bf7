-- Dashboard tiles for all segments.
-- needs: latest_totals, latest_distinct_destinations, latest_alerts
SELECT t.latest_month, t.passengers, t.direct_flights, d.destinations, (SELECT count(*) FROM latest_alerts) AS alerts
FROM latest_totals t, latest_distinct_destinations d
