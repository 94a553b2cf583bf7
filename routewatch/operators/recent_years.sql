-- Master rows of the monitoring window.
-- needs: traffic_master
SELECT date, year, month, segment_label, origin_zone, destination, destination_continent, passengers, direct_flights
FROM traffic_master WHERE year >= 2019
