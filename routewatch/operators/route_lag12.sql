-- Route-month values 12 rows earlier in the series.
-- needs: route_sums
SELECT date, segment_label, origin_zone, destination, destination_continent,
       lag(passengers, 12) OVER (PARTITION BY origin_zone, destination, segment_label ORDER BY date, destination_continent) AS passengers_last_year, lag(direct_flights, 12) OVER (PARTITION BY origin_zone, destination, segment_label ORDER BY date, destination_continent) AS direct_flights_last_year
FROM route_sums
