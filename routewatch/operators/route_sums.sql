-- Passenger and flight totals per route-month from 2019.
-- needs: traffic_master
SELECT date, year, month, segment_label, origin_zone, destination, destination_continent,
       sum(passengers) AS passengers, sum(direct_flights) AS direct_flights
FROM traffic_master WHERE year >= 2019
GROUP BY date, year, month, segment_label, origin_zone, destination, destination_continent
