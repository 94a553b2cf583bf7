-- The 10 busiest alerts, listed by volume ascending.
-- needs: alerts_by_volume
SELECT row_number() OVER (ORDER BY passengers, segment_label, origin_zone, destination, destination_continent) AS position, segment_label, origin_zone, destination, destination_continent, passengers
FROM alerts_by_volume WHERE position <= 10
