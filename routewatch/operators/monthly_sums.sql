-- Measure totals per month and segment.
-- needs: traffic_master
SELECT date, year, month, segment_label, sum(passengers) AS passengers, sum(commercial_units) AS commercial_units,
       sum(direct_flights) AS direct_flights
FROM traffic_master GROUP BY date, year, month, segment_label
