-- Completion figures of a batch run.
-- needs: traffic_master, latest_alerts
SELECT count(*) AS master_rows, min(year) AS first_year, max(year) AS last_year,
       (SELECT count(*) FROM latest_alerts) AS alerts FROM traffic_master
