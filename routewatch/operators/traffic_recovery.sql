-- Per route series: deepest fall of twelve-month passengers from their peak, and the month the peak was regained.
-- needs: yearly_levels
SELECT s.origin_zone, s.destination, s.segment_label, s.peak_date, s.peak_passengers, s.date AS trough_date,
       s.level AS trough_passengers, CASE WHEN s.peak_passengers > 0 THEN s.fall / s.peak_passengers * 100 END AS drop_pct,
       (SELECT min(l.date) FROM yearly_levels l WHERE l.origin_zone = s.origin_zone AND l.destination = s.destination
        AND l.segment_label = s.segment_label AND l.date > s.date AND l.level >= s.peak_passengers) AS recovery_date
FROM (SELECT l.*, p.peak_passengers - l.level AS fall, p.peak_passengers,
             (SELECT min(e.date) FROM yearly_levels e WHERE e.origin_zone = l.origin_zone AND e.destination = l.destination
              AND e.segment_label = l.segment_label AND e.level = p.peak_passengers) AS peak_date
      FROM yearly_levels l, LATERAL (SELECT max(e.level) AS peak_passengers FROM yearly_levels e WHERE e.origin_zone = l.origin_zone
                              AND e.destination = l.destination AND e.segment_label = l.segment_label AND e.date <= l.date) p) s
WHERE fall > 0
QUALIFY row_number() OVER (PARTITION BY s.origin_zone, s.destination, s.segment_label ORDER BY fall DESC, s.date) = 1
