-- Measure sums per month and route over all history.
-- needs: traffic_master
SELECT date, segment_label, origin_zone, destination, destination_continent, sum(passengers) AS passengers,
       sum(commercial_units) AS commercial_units, sum(direct_flights) AS direct_flights
FROM traffic_master GROUP BY date, segment_label, origin_zone, destination, destination_continent
