-- Master rows and latest alert rows.
-- needs: traffic_master, latest_alerts
SELECT count(*) AS master_rows, (SELECT count(*) FROM latest_alerts) AS alert_rows FROM traffic_master
