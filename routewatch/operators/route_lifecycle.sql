-- Per route series: first and last month, months active, missing and empty, total passengers.
-- needs: traffic_master
SELECT segment_label, origin_zone, destination, min(date) AS first_month, max(date) AS last_month,
       count(*) AS months_active,
       CAST((year(max(date)) - year(min(date))) * 12 + month(max(date)) - month(min(date)) + 1 - count(*) AS BIGINT) AS months_missing,
       count(*) FILTER (WHERE passengers = 0) AS zero_months, sum(passengers) AS passengers
FROM (SELECT segment_label, origin_zone, destination, date, sum(passengers) AS passengers
      FROM traffic_master GROUP BY ALL)
GROUP BY segment_label, origin_zone, destination
