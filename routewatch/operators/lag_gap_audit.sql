-- Route-months whose 12-rows-back base is not exactly twelve months earlier.
-- needs: route_sums
SELECT * FROM (
  SELECT date, segment_label, origin_zone, destination, destination_continent, base_date,
         CAST((year(date) - year(base_date)) * 12 + month(date) - month(base_date) AS INTEGER) AS months_back
  FROM (SELECT *, lag(date, 12) OVER (PARTITION BY origin_zone, destination, segment_label ORDER BY date, destination_continent) AS base_date FROM route_sums))
WHERE base_date IS NOT NULL AND months_back <> 12
