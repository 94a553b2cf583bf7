-- Exact distinct destinations per month and segment.
-- needs: traffic_master
SELECT date, segment_label, count(DISTINCT destination) AS destinations FROM traffic_master GROUP BY date, segment_label
