-- Master rows stored per year.
-- needs: traffic_master
SELECT year, count(*) AS rows FROM traffic_master GROUP BY year
