-- The 15 busiest monitor rows of the last month, all segments.
-- needs: monthly_indicators, destination_monitor
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY passengers DESC, segment_label, origin_zone, destination, destination_continent) AS position, date, segment_label, origin_zone, destination, destination_continent, passengers, passengers_yoy_pct
  FROM destination_monitor WHERE date = (SELECT max(date) FROM monthly_indicators))
WHERE position <= 15
