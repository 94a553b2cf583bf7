-- Passenger deviation from last year's base for each monitor row.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers AS value, passengers_last_year AS base,
       CASE WHEN passengers_last_year IS NULL THEN NULL
            WHEN passengers_last_year = 0 THEN CASE WHEN passengers > 0 THEN 'inf'::DOUBLE WHEN passengers < 0 THEN '-inf'::DOUBLE END
            ELSE (passengers - passengers_last_year) / passengers_last_year * 100 END AS deviation
FROM destination_monitor
