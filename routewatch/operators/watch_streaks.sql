-- Latest alerts with their run of consecutive watched rows in the series.
-- needs: destination_monitor
SELECT date, segment_label, origin_zone, destination, destination_continent, passengers, alert_reason,
       CAST(rn - COALESCE(last_quiet, 0) AS BIGINT) AS watch_streak
FROM (SELECT *, max(CASE WHEN alert_level <> 'watch' THEN rn END) OVER (
                  PARTITION BY origin_zone, destination, segment_label ORDER BY date, destination_continent
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_quiet
      FROM (SELECT *, row_number() OVER (PARTITION BY origin_zone, destination, segment_label
                                         ORDER BY date, destination_continent) AS rn
            FROM destination_monitor))
WHERE date = (SELECT max(date) FROM destination_monitor) AND alert_level = 'watch'
