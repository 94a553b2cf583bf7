-- Watch table of all segments, busiest first.
-- needs: alert_projection
SELECT row_number() OVER (ORDER BY passengers DESC, passengers_yoy_pct DESC NULLS LAST, segment_label, origin_zone,
                          destination, destination_continent) AS position, * FROM alert_projection
