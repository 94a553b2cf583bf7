-- Three-row moving mean of route passengers.
-- needs: route_sums
SELECT date, segment_label, origin_zone, destination, destination_continent,
       CASE WHEN count(*) OVER (PARTITION BY origin_zone, destination, segment_label ORDER BY date, destination_continent ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(passengers) OVER (PARTITION BY origin_zone, destination, segment_label ORDER BY date, destination_continent ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_3m_passengers
FROM route_sums
